"""Finding and removing passages of test sets in training documents.

The test items' word windows form a broadcast table; each document's word
positions are looked up in it by the hash of the words that begin there, and a
hit counts only if all words of the window agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.llm.text import ascii_lower, let, split_words, stored
from postwave.sources.tables import read_table

# Everything that is not a digit, a letter a-z or a character beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATORS_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORDS_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
ANCHOR_WORDS = 4
# Texts are scanned in blocks of so many words, so that a word's row carries its block and not the whole text.
BLOCK_WORDS = 64
# Windows of one broadcast table (about 0.5 KB each); a larger test set is scanned for in blocks of this size.
MAX_BROADCAST_WINDOWS = 200_000


def _window_table(benchmark: DataFrame, item_id: str, item_text: str, size: int) -> DataFrame:
    """Distinct windows: ``anchor``, ``length``, ``window`` (words) and ``items`` (ids as strings)."""
    words = benchmark.select(F.col(item_id).cast("string").alias("item"),
                             split_words(ascii_lower(F.col(item_text)), SEPARATORS).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = (
        words.where(F.size("words") > 0)
        .select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window"))
        .groupBy("window").agg(F.collect_set("item").alias("items"))
    )
    length = F.size("window")
    return windows.select(
        F.xxhash64(F.slice("window", 1, ANCHOR_WORDS)).alias("anchor"), length.alias("length"), "window", "items")


def _anchors(words: Column, lengths: list[int]) -> Column:
    """For each anchor length, the hash of the words at every position of a block where so many words are left."""
    def of(length: int) -> Column:
        last = F.least(F.size(words) - length + 1, F.lit(BLOCK_WORDS))
        hashed = F.transform(F.sequence(F.lit(1), last), lambda i: F.struct(
            i.alias("at"), F.xxhash64(F.array(*[F.get(words, i + k) for k in range(-1, length - 1)])).alias("anchor")))
        return F.when(last > 0, hashed).otherwise(F.array().cast("array<struct<at:int,anchor:bigint>>"))

    return F.concat(*[of(length) for length in lengths])


def find_test_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id: str = "item_id", item_text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """What each document shares with the test items.

    A window is ``size`` consecutive words of an item (all of a shorter one).
    Returns a row per row of ``docs``: the id, ``fingerprint`` (of the text),
    ``n_words``, ``n_hit`` (words inside an occurrence of a window),
    ``ranges`` (word positions of the occurrences, from 0, end exclusive) and
    ``items`` (sorted ids of the items found, as strings).  A null or empty
    text has no words; items without words match nothing; an item with a null
    id counts for ``n_hit`` but is not listed.  Repeated rows give repeated
    results.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    windows = stored(_window_table(benchmark, item_id, item_text, size), "test_windows")
    # At most ANCHOR_WORDS numbers.
    lengths = [r[0] for r in windows.select(F.least("length", F.lit(ANCHOR_WORDS)).alias("n")).distinct().collect()]
    blocks = max(1, -(-windows.count() // MAX_BROADCAST_WINDOWS))
    marker = spark.range(1).select(
        F.lit(0).cast("long").alias("anchor"), F.lit(0).alias("length"),
        F.array().cast("array<string>").alias("window"), F.array().cast("array<string>").alias("items"))

    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("fingerprint"),
                        split_words(ascii_lower(F.col(text_col)), SEPARATORS).alias("words"))
    # The element at 0 keeps a row of every document, found or not.
    mark = F.array(F.struct(F.lit(0).alias("at"), F.lit(0).cast("long").alias("anchor")))
    # A block ends with the words that a window begun in it may still need.
    blocks_of_words = words.select("id", "fingerprint", F.size("words").alias("n_words"), F.inline(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(BLOCK_WORDS)),
        lambda first: F.struct(first.alias("first"), F.slice("words", first + 1, BLOCK_WORDS + size - 1).alias("block")))))
    places = blocks_of_words.select("id", "fingerprint", "n_words", "first", "block", F.inline(F.concat(
        F.when(F.col("first") == 0, mark).otherwise(F.slice(mark, 1, 0)), *([_anchors(F.col("block"), sorted(lengths))] if lengths else []))))

    def hits(block: int) -> DataFrame:
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block) if blocks > 1 else windows
        table = F.broadcast(own.unionByName(marker) if block == 0 else own).alias("t")
        same = ((F.col("p.anchor") == F.col("t.anchor")) & ((F.col("p.at") == 0) == (F.col("t.length") == 0))
                & (F.slice("p.block", F.greatest("p.at", F.lit(1)), F.col("t.length")) == F.col("t.window")))
        return places.alias("p").join(table, same).select(
            "id", "fingerprint", "n_words", F.col("first") + F.col("at") - 1, "length", "items"
        ).toDF("id", "fingerprint", "n_words", "start", "length", "items")

    found = reduce(DataFrame.unionByName, [hits(b) for b in range(blocks)])
    by_doc = found.groupBy("id", "fingerprint", "n_words").agg(
        F.count_if(F.col("length") == 0).alias("copies"),
        F.sort_array(F.collect_set(F.when(F.col("length") > 0, F.struct(
            F.col("start"), (F.col("start") + F.col("length")).alias("end"))))).alias("ranges"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate(
        "ranges", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("to")),
        lambda s, r: F.struct((s["n"] + F.greatest(r["end"] - F.greatest(r["start"], s["to"]), F.lit(0))).alias("n"),
                              F.greatest(r["end"], s["to"]).alias("to")))["n"]
    return by_doc.select(
        F.col("id").alias(id_col), "fingerprint", F.col("n_words").cast("long").alias("n_words"),
        covered.alias("n_hit"), "ranges", "items", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy")
    ).drop("_copy")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies in a test passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        **options) -> DataFrame:
    """``docs`` without the documents of which at least a twentieth is test passages; columns unchanged."""
    found = find_test_passages(docs, benchmark, id_col, text_col, **options)
    bad = found.where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select(
        F.col(id_col).alias("_id"), F.col("fingerprint").alias("_fingerprint")).distinct()
    return docs.join(bad, F.col("_id").eqNullSafe(docs[id_col]) & (F.col("_fingerprint") == F.xxhash64(docs[text_col])),
                     "left_anti")


def remove_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    **options) -> DataFrame:
    """``docs`` with the words of test passages, and what separates them from the next word, cut from the text."""
    found = find_test_passages(docs, benchmark, id_col, text_col, **options).where("n_hit > 0").select(
        F.col(id_col).alias("_id"), F.col("fingerprint").alias("_fingerprint"), F.col("ranges").alias("_ranges")).distinct()
    text = docs[text_col]
    cut = let(F.split(text, WORDS_ANY_CASE, -1), lambda gaps: F.concat(gaps[0], F.array_join(F.transform(
        split_words(text, SEPARATORS_ANY_CASE),
        lambda word, i: F.when(F.exists("_ranges", lambda r: (r["start"] <= i) & (i < r["end"])), "")
        .otherwise(F.concat(word, F.get(gaps, i + 1)))), "")))
    joined = docs.join(found, F.col("_id").eqNullSafe(docs[id_col]) & (F.col("_fingerprint") == F.xxhash64(text)), "left")
    return joined.select(*[F.when(F.col("_ranges").isNull(), text).otherwise(cut).alias(c) if c == text_col else docs[c]
                           for c in docs.columns])


def test_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much of each document is passages of the benchmark, and of which items."""
    found = find_test_passages(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
