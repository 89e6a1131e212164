"""Replacing personal data by pseudonyms of the same format.

Card, phone, network-address and identity numbers and dates are validated and
then permuted with a keyed Feistel network over exactly the values that their
format allows: a card number stays a valid card number, a date a date.  Equal
values get equal pseudonyms in every document, and different ones differ, so
records stay linked without naming anyone.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.llm.spans import replace_matches
from postwave.llm.text import let
from postwave.sources.tables import read_table

KEY_SETTING = "spark.postwave.pseudonymKey"
ROUNDS = 8

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
DATE = r"(?=\d+([./-]))(?:\d{4}\1\d{2}\1\d{2}|\d{1,2}\1\d{1,2}\1\d{4})"
CARD = r"\d{13,19}|\d{4}([ -])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{4,5})"
IDENTITY = r"\d{3}-\d{2}-\d{4}"
PHONE = (r"\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}"
         r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}([ .-])\d{3}\3\d{4}")
# The day of a timestamp such as 2024-02-29T10:15.
STAMPED = r"\d{4}-\d{2}-\d{2}(?=[Tt]\d{2})"
PERSONAL = (rf"{EMAIL}|(?<![\p{{L}}\p{{N}}.])(?:{STAMPED}|(?:{ADDRESS}|{DATE}|{CARD}|{IDENTITY}|{PHONE})(?![\p{{L}}\p{{N}}])(?!\.\d))")

# The 400 years from 1800 have 146,097 = 189 * 773 days.
FIRST_DAY, DAY_FACTORS = "1800-01-01", (189, 773)


def feistel(left: Column, right: Column, lefts: Column, rights: Column, key: Column) -> Column:
    """Permute the pairs (0 <= left < lefts, 0 <= right < rights): a struct of ``left`` and ``right``."""
    def mixed(value: Column, turn: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, turn, size, value), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"),
                     lefts.cast("long").alias("lefts"), rights.cast("long").alias("rights"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, turn: F.struct(
        s["right"].alias("left"), F.pmod(s["left"] + F.pmod(mixed(s["right"], turn, s["lefts"]), s["lefts"]), s["lefts"]).alias("right"),
        s["rights"].alias("lefts"), s["lefts"].alias("rights")))


def permuted_digits(digits: Column, key: Column) -> Column:
    """A string of 2 to 36 digits, permuted among those of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.concat(F.lit("1"), F.repeat(F.lit("0"), n)).cast("long")
    pair = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), size(half), size(rest), key)
    return let(pair, lambda p: F.concat(F.lpad(p["left"].cast("string"), half, "0"), F.lpad(p["right"].cast("string"), rest, "0")))


def luhn_sum(digits: Column) -> Column:
    """The Luhn checksum of a digit string, 0 if it is valid."""
    last = F.length(digits)
    doubled = F.transform(F.sequence(F.lit(1), last), lambda i: let(
        F.substring(digits, i, F.lit(1)).cast("int") * (1 + (last - i) % 2), lambda d: F.when(d > 9, d - 9).otherwise(d)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10


def in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    return F.array_join(F.transform(F.split(value, "[0-9]", -1), lambda gap, i: F.concat(gap, F.substring(digits, i + 1, F.lit(1)))), "")


def _card(value: Column, key: Column) -> Column:
    """Valid card numbers only: the check digit is computed anew."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    checked = let(body, lambda b: F.concat(b, F.pmod(10 - luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(luhn_sum(digits) == 0, in_format(value, checked)).otherwise(value)


def _phone(value: Column, key: Column) -> Column:
    """The last ten digits change; a country code before them stays."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    own = F.least(F.length(digits), F.lit(10))
    return in_format(value, F.concat(F.substring(digits, F.lit(1), F.length(digits) - own),
                                     permuted_digits(F.substring(digits, F.length(digits) - own + 1, own), key)))


def _address(value: Column, key: Column) -> Column:
    """Four numbers up to 255."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    block = F.lit(65536)
    pair = feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], block, block, key)
    joined = let(pair, lambda p: F.concat_ws(".", *[x for side in ("left", "right")
                                                    for x in (F.floor(p[side] / 256), p[side] % 256)]))
    return F.when(F.forall(parts, lambda p: p < 256), joined).otherwise(value)


def _date(value: Column, key: Column) -> Column:
    """Real dates from 1800 to 2199: year first, day first or, where only that is a date, month first."""
    def moved(day: Column, pattern: str) -> Column:
        index = F.date_diff(day, F.lit(FIRST_DAY).cast("date"))
        lefts, rights = DAY_FACTORS
        pair = feistel(F.floor(index / rights), index % rights, F.lit(lefts), F.lit(rights), key)
        new = let(pair, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["left"] * rights + p["right"]).cast("int")))
        return F.when(F.year(day).between(1800, 2199), F.date_format(new, pattern))

    mark = F.regexp_extract(value, "[./-]", 0)
    parts = F.transform(F.split(value, "[./-]"), lambda p: F.lpad(p, F.greatest(F.length(p), F.lit(2)), "0"))
    day = lambda *order: F.try_to_date(F.concat_ws("-", *[parts[i] for i in order]), "yyyy-MM-dd")
    return F.coalesce(
        *[F.when((F.length(parts[0]) == 4) == (order[0] == 0), F.replace(moved(day(*order), pattern), F.lit("-"), mark))
          for order, pattern in (((0, 1, 2), "yyyy-MM-dd"), ((2, 1, 0), "dd-MM-yyyy"), ((2, 0, 1), "MM-dd-yyyy"))],
        value)


def pseudonym(value: Column, key: Column) -> Column:
    """What replaces one match of PERSONAL; a number or date that isn't valid stays."""
    whole = lambda pattern: value.rlike(rf"^(?:{pattern})$")
    keyed = lambda kind: F.concat(key, F.lit(f"|{kind}"))
    mailbox = F.substring(F.sha2(F.concat_ws("|", keyed("email"), F.lower(value)), 256), 1, 16)
    identity = in_format(value, permuted_digits(F.regexp_replace(value, "-", ""), keyed("identity")))
    return (
        F.when(F.contains(value, F.lit("@")), F.concat(F.lit("p"), mailbox, F.lit("@example.org")))
        .when(whole(ADDRESS), _address(value, keyed("address")))
        .when(whole(DATE), _date(value, keyed("date")))
        .when(whole(CARD.replace(r"\2", r"\1")), _card(value, keyed("card")))
        .when(whole(IDENTITY), F.when(value.rlike("^(?!000|666|9)...-(?!00)..-(?!0000)"), identity).otherwise(value))
        .otherwise(_phone(value, keyed("phone")))
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; rows and other columns unchanged.

    E-mail addresses become keyed addresses at one neutral domain; numbers and
    dates keep their format.  A null text stays null.
    """
    return docs.withColumn(text_col, replace_matches(docs[text_col], PERSONAL, lambda m: pseudonym(m, F.lit(key))))


def session_key(spark: SparkSession) -> str:
    """The key in the session's settings; without one, a random key that the session then keeps.

    Set a key to link the pseudonyms of several sessions.
    """
    if not spark.conf.get(KEY_SETTING, ""):
        spark.conf.set(KEY_SETTING, os.urandom(32).hex())
    return spark.conf.get(KEY_SETTING)


def pseudonymised_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents with their personal data replaced by pseudonyms."""
    return pseudonymise(read_table(spark, table_dir, "documents"), session_key(spark))
