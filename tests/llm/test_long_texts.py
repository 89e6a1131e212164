"""Texts longer than the blocks they are handled in, and dates in every format, against plain-Python versions."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from postwave.llm.decontamination import BLOCK_WORDS, find_test_passages
from postwave.llm.pii import KEY_SETTING, pseudonymise, session_key
from postwave.llm.spans import BLOCK, match_spans


def test_windows_are_found_wherever_blocks_end(spark):
    rng = random.Random(3)
    items = [[rng.choice("abcdef") + str(rng.randrange(4)) for _ in range(n)] for n in (20, 13, 5, 2, 1, 30)]
    texts = [[]]
    for n in (1, 12, BLOCK_WORDS - 1, BLOCK_WORDS, BLOCK_WORDS + 1, 5 * BLOCK_WORDS):
        text = []
        while len(text) < n:
            item = rng.choice(items)
            at = rng.randrange(len(item))
            text += item[at:at + rng.randrange(1, 31)] if rng.random() < 0.7 else ["x"]
        texts.append(text[:n])
    texts.append(["x"] * (BLOCK_WORDS - 3) + items[0] + ["x"] * 40)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_test_passages(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        hit, seen = set(), set()
        for number, item in enumerate(items):
            size = min(13, len(item))
            windows = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)}
            for at in range(len(text) - size + 1):
                if tuple(text[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    seen.add(str(number))
        assert got[i] == (len(text), len(hit), sorted(seen)), i


def test_matches_of_a_long_text_are_all_placed(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice(["é", "12", "7 ", "x", "\n"]) for _ in range(n)) for n in (1, BLOCK, 5 * BLOCK)]
    texts += ["7 " * BLOCK, "7 " * (BLOCK - 1), "7 " * (BLOCK + 1), "", None]
    found = (spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
             .select("i", match_spans(F.col("text"), r"(\d+)x?", 1).alias("spans")).collect())
    for row in found:
        expected = [(m.start(), m.end(), m[1]) for m in re.finditer(r"([0-9]+)x?", texts[row.i] or "")]
        assert [tuple(s) for s in row.spans] == expected


def test_a_day_has_one_pseudonym_in_every_format(spark):
    text = "2024-02-29 2024/02/29 2024.02.29 29-02-2024 29/02/2024 29.02.2024 02/29/2024 2024-02/29 2024/02/31 31-02-2024"
    got = pseudonymise(spark.createDataFrame([(text,)], "text string"), "key").first().text.split(" ")
    year, month, day = got[0].split("-")
    assert got[0] != "2024-02-29"
    assert got == [f"{year}-{month}-{day}", f"{year}/{month}/{day}", f"{year}.{month}.{day}", f"{day}-{month}-{year}",
                   f"{day}/{month}/{year}", f"{day}.{month}.{year}", f"{month}/{day}/{year}", "2024-02/29", "2024/02/31", "31-02-2024"]


def test_a_session_without_a_key_makes_its_own(spark):
    spark.conf.unset(KEY_SETTING)
    key = session_key(spark)
    assert len(key) == 64 and session_key(spark) == key
    spark.conf.set(KEY_SETTING, "of the team")
    assert session_key(spark) == "of the team"
    spark.conf.unset(KEY_SETTING)
