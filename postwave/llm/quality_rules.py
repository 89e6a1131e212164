"""Rejecting documents whose text statistics are broken or far from their peers'.

Fixed rules drop very short and very repetitive texts.  The rest are judged by
robust multivariate outlier detection: for each language and source, the
minimum covariance determinant estimate finds the centre and spread of the
most regular part of the documents, and documents at an extreme Mahalanobis
distance from it are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.llm.text import WHITE_SPACE_CHARS, let, split_words, stored, without_chars
from postwave.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# The transformed statistics and the least spread each is given, so that one
# that is constant in a group doesn't turn every small difference into an outlier.
FEATURES = {
    "word_length": 0.05,      # log of the mean word length
    "symbols": 0.05,          # square root of the symbols' share of the characters in words
    "repeated_lines": 0.1,    # square root of the repeated lines' share of the words' number
    "repeated_words": 0.1,    # square root of the share of words in repeated windows
}
# Share of a group that the estimate rests on; up to the rest may be arbitrary junk.
CORE_SHARE = 0.75
STEPS = 6
# Documents of smaller groups are judged by their language, then by all documents; if these are fewer, none is rejected.
LEAST_GROUP = 200
# Median of the chi-square distribution with four degrees of freedom, and the squared distance beyond which a
# document is rejected: six standard deviations, as text statistics have heavier tails than a normal distribution.
CHI2_MEDIAN = 3.3567
LIMIT = 36.0


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """How many of ``words`` lie in a ``size``-word window that occurs at least twice."""
    last = F.size(words) - size
    windows = F.sort_array(F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        F.xxhash64(*[F.get(words, i + k) for k in range(size)]).alias("window"), i.alias("at"))))
    again = let(windows, lambda w: F.filter(w, lambda x, i: (
        (F.get(w, i - 1)["window"] == x["window"]) | (F.coalesce(F.get(w, i + 1)["window"] == x["window"], F.lit(False))))))
    # At i = 0 the comparison with the window before is null, which a filter takes as false.
    starts = F.sort_array(F.transform(again, lambda x: x["at"]))
    added = let(starts, lambda s: F.transform(s, lambda at, i: F.least(F.lit(size), F.coalesce(F.get(s, i + 1) - at, F.lit(size)))))
    return F.when(last >= 1, F.aggregate(added, F.lit(0), lambda total, n: total + n)).otherwise(F.lit(0))


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts of one text, as bigint columns; all 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "word_chars": F.length(without_chars(text, WHITE_SPACE_CHARS)),
        "n_symbols": F.length(text) - F.length(without_chars(text, SYMBOLS)),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
    }
    per_words = let(split_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_window_words(w).cast("long").alias("n_repeat_words")))
    return {"of_words": per_words, **{name: value.cast("long") for name, value in counts.items()}}


def breaks_rules(n_words: Column, n_repeat_words: Column) -> Column:
    """Too few words, or over half of them in repeated windows."""
    return (n_words < LEAST_WORDS) | (100 * n_repeat_words > MOST_REPEATED_PERCENT * n_words)


def _features(df: DataFrame) -> DataFrame:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    values = {
        "word_length": F.log(chars / words), "symbols": F.sqrt(F.col("n_symbols") / chars),
        "repeated_lines": F.sqrt(F.col("n_dup_lines") / words), "repeated_words": F.sqrt(F.col("n_repeat_words") / words),
    }
    return df.withColumns(values)


def _grouped(rows: DataFrame) -> DataFrame:
    """Each document's ``group``, by which it is judged, and its ``member_of``, the groups whose estimates it takes part in.

    The group is the language and source, or else the language, or else all documents, whichever first is large enough.
    A coarser group has all of its documents, also those with a group of their own.
    """
    by_source = rows.groupBy("lang", "source").agg(F.count("*").alias("n_source"))
    by_lang = by_source.groupBy("lang").agg(F.sum("n_source").alias("n_lang"), F.min("n_source").alias("least_source"))
    least = by_lang.agg(F.min("n_lang").alias("least_lang"))
    source, lang, every = F.to_json(F.array("lang", "source")), F.to_json(F.array("lang")), F.lit("[]")
    large_source, large_lang = F.col("n_source") >= LEAST_GROUP, F.col("n_lang") >= LEAST_GROUP
    groups = by_source.join(by_lang, "lang").crossJoin(F.broadcast(least)).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        F.when(large_source, source).when(large_lang, lang).otherwise(every).alias("group"),
        F.array_compact(F.array(
            F.when(large_source, source), F.when(large_lang & (F.col("least_source") < LEAST_GROUP), lang),
            F.when(F.col("least_lang") < LEAST_GROUP, every))).alias("member_of"))
    return rows.join(groups, (F.col("lang") == F.col("_lang")) & (F.col("source") == F.col("_source"))).drop("_lang", "_source")


def _inverse(covariance: Column, p: int) -> Column:
    """Inverse (row by row) and log-determinant of a positive definite matrix, by Gauss-Jordan elimination."""
    start = F.struct(covariance.alias("m"), F.lit(0.0).alias("log_det"))

    def eliminate(s: Column, k: Column) -> Column:
        m = s["m"]
        pivot = F.get(m, k * p + k)

        def entry(x: Column, at: Column) -> Column:
            row, column = F.floor(at / p), at % p
            return (F.when((row == k) & (column == k), 1 / pivot).when(row == k, x / pivot)
                    .when(column == k, -x / pivot).otherwise(x - F.get(m, (row * p + k).cast("int")) * F.get(m, k * p + column) / pivot))

        return F.struct(F.transform(m, entry).alias("m"), (s["log_det"] + F.log(pivot)).alias("log_det"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(p - 1)), start, eliminate)


def _estimate(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Centre, inverse covariance and its log-determinant of the rows of each group."""
    names, floors = list(FEATURES), list(FEATURES.values())
    p = len(names)
    moments = [F.avg(n).alias(f"mean_{n}") for n in names] + [
        F.covar_pop(names[i], names[j]).alias(f"cov_{i}_{j}") for i in range(p) for j in range(i, p)]
    entry = lambda i, j: F.col(f"cov_{min(i, j)}_{max(i, j)}") + (floors[i] ** 2 if i == j else 0.0)
    made = rows.groupBy(*keys).agg(*moments).withColumn(
        "inverse", _inverse(F.array(*[entry(i, j) for i in range(p) for j in range(p)]), p))
    return made.select(*keys, F.array(*[f"mean_{n}" for n in names]).alias("centre"),
                       F.col("inverse.m").alias("inverse"), F.col("inverse.log_det").alias("log_det"))


def _distance() -> Column:
    """Squared Mahalanobis distance of a row joined with its group's estimate."""
    names = list(FEATURES)
    z = [F.col(n) - F.get("centre", F.lit(i)) for i, n in enumerate(names)]
    terms = [(1 if i == j else 2) * F.get("inverse", F.lit(i * len(names) + j)) * z[i] * z[j]
             for i in range(len(names)) for j in range(i, len(names))]
    return reduce(lambda a, b: a + b, terms)


def robust_estimates(rows: DataFrame, steps: int = STEPS) -> DataFrame:
    """The minimum covariance determinant estimate of each ``group`` of feature rows.

    Two starts, the rows within the medians' neighbourhood and all rows, are
    improved by concentration steps: keep the CORE_SHARE of the rows closest to
    the estimate, estimate anew.  The start with the smaller determinant wins.
    Returns ``group``, ``centre``, ``inverse`` and ``scale``, the factor that
    makes squared distances comparable with a chi-square distribution.
    """
    middle = rows.groupBy("group").agg(*[F.percentile_approx(n, 0.5).alias(f"mid_{n}") for n in FEATURES])
    near = rows.join(middle, "group").withColumn("away", reduce(lambda a, b: a + b, [
        ((F.col(n) - F.col(f"mid_{n}")) / floor) ** 2 for n, floor in FEATURES.items()]))
    half = near.groupBy("group").agg(F.percentile_approx("away", 0.5).alias("half"))
    core = near.join(half, "group").where(F.col("away") <= F.col("half"))
    starts = _estimate(core, ["group"]).withColumn("start", F.lit(0)).unionByName(
        _estimate(rows, ["group"]).withColumn("start", F.lit(1)))
    estimates = stored(starts, "outlier_estimates")
    for _ in range(steps):
        measured = rows.join(estimates, "group").withColumn("distance", _distance())
        cut = measured.groupBy("group", "start").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("cut"))
        core = measured.join(cut, ["group", "start"]).where(F.col("distance") <= F.col("cut"))
        estimates = stored(_estimate(core, ["group", "start"]), "outlier_estimates")
    best = estimates.groupBy("group").agg(F.min_by(F.struct("centre", "inverse"), F.struct("log_det", "start")).alias("best")).select("group", "best.*")
    scale = rows.join(best, "group").groupBy("group").agg(
        F.greatest(F.percentile_approx(_distance(), 0.5, 1000) / CHI2_MEDIAN, F.lit(1.0)).alias("scale"), F.count("*").alias("n"))
    return best.join(scale, "group")


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source", limit: float = LIMIT) -> DataFrame:
    """The statistics of each document and whether to keep it.

    Returns a row per row of ``docs``: the id, ``fingerprint`` (of the text),
    the counts, ``base_failed`` (a fixed rule rejects it), ``distance`` (squared
    and scaled, from its group's robust centre; null if its group is too small)
    and ``kept``.  Null languages and sources are groups of their own; a null
    text has no words and fails.  Other columns of ``docs`` are ignored.
    """
    counts = text_statistics(F.col(text_col))
    read = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("fingerprint"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        *[value.alias(name) for name, value in counts.items()])
    read = stored(read.select("*", "of_words.*").drop("of_words"), "text_statistics")
    read = read.withColumn("base_failed", breaks_rules(F.col("n_words"), F.col("n_repeat_words")))
    rows = stored(_grouped(_features(read.where(~F.col("base_failed")))).select("row", "group", "member_of", *FEATURES), "text_features")
    estimates = robust_estimates(rows.select(F.explode("member_of").alias("group"), *FEATURES)).where(F.col("n") >= LEAST_GROUP)
    far = rows.join(estimates, "group").select("row", (_distance() / F.col("scale")).alias("distance"))
    return read.join(far, "row", "left").select(
        F.col("id").alias(id_col), "fingerprint", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit)).alias("kept"))


def keep_regular(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the rejected documents; columns unchanged."""
    bad = judge_documents(docs, id_col, text_col, **options).where(~F.col("kept")).select(
        F.col(id_col).alias("_id"), F.col("fingerprint").alias("_fingerprint")).distinct()
    return docs.join(bad, F.col("_id").eqNullSafe(docs[id_col]) & (F.col("_fingerprint") == F.xxhash64(docs[text_col])),
                     "left_anti")


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Text statistics and verdict for every document."""
    return judge_documents(read_table(spark, table_dir, "documents")).drop("fingerprint")
