"""Hashtag occurrences, counts and the durable hashtag table.

The hashtag table is kept in normalized form under one folder:

- ``counts/source=S``: ``(hashtag, language, count)`` contributions,
- ``ids/source=S``: ``(hashtag, language, tweet_id)``, one row per occurrence,

where ``S`` is ``base`` for the starting table and one name per applied
batch.  Applying a batch overwrites only its own ``source`` folders, so a
replayed batch changes nothing.  A batch is listed in ``manifest/`` only
after both of its folders are written, and readers take only listed
sources, so a half-written batch is never read.
Counts are read with a partial aggregate; id lists are only assembled when
the list form of the table is asked for, and a single key's posts are read
with a pushed-down filter instead of a list.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from postwave.operators.filters import filter_language, filter_taggable
from postwave.operators.ranking import top_k, top_k_per_group
from postwave.session import checkpointed
from postwave.sinks.manifest import commit_source, current_sources, has_source, source_name

COUNTS_SCHEMA = StructType([
    StructField("hashtag", StringType()),
    StructField("language", StringType()),
    StructField("count", LongType()),
    StructField("source", StringType()),
])
IDS_SCHEMA = StructType([
    StructField("hashtag", StringType()),
    StructField("language", StringType()),
    StructField("tweet_id", LongType()),
    StructField("source", StringType()),
])
BASE_SOURCE = "base"
# Sources that a later run replaces; they are never merged with others.
GROWING_PREFIX = "growing-"


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """One row per hashtag occurrence: ``tweet_id, hashtag, language, ts``.

    Only posts with both a language and a tag list count; empty-string tags
    are skipped, a repeated tag gives repeated rows, and case is kept.
    """
    return (
        filter_taggable(posts)
        .select("tweet_id", F.explode("hashtags").alias("hashtag"), "language", "ts")
        .where(F.col("hashtag").isNotNull() & (F.col("hashtag") != ""))
        .select("tweet_id", "hashtag", "language", "ts")
    )


def merge_tweet_ids(ids: DataFrame) -> DataFrame:
    """``(hashtag, language, tweet_ids)`` with every id of a key, sorted, duplicates kept."""
    return ids.groupBy("hashtag", "language").agg(
        F.sort_array(F.collect_list("tweet_id")).alias("tweet_ids")
    )


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Count and sorted id list per exact ``(hashtag, language)`` over stream posts."""
    return (
        explode_hashtags(posts).groupBy("hashtag", "language")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.sort_array(F.collect_list("tweet_id")).alias("tweet_ids"),
        )
    )


def hashtag_language_mix(posts: DataFrame) -> DataFrame:
    """How each hashtag's uses split across language codes: ``uses``, ``share`` and the number of ``languages``.

    Uses are counted first, so a hashtag brings together one row per code.
    """
    uses = explode_hashtags(posts).groupBy("hashtag", "language").agg(F.count(F.lit(1)).alias("uses"))
    whole = Window.partitionBy("hashtag")
    return uses.select("hashtag", "language", "uses", (F.col("uses") / F.sum("uses").over(whole)).alias("share"),
                       F.count(F.lit(1)).over(whole).alias("languages"))


def hashtag_pairs(posts: DataFrame, lang: str) -> DataFrame:
    """Hashtags used together in posts of ``lang``: ``posts`` with both, with either, and their ``overlap``.

    ``overlap`` is the share of posts with both tags among those with at least
    one.  Posts with the same tags are counted before their pairs are listed,
    so a popular set of tags costs one row per pair however many posts use it,
    and pairs are listed one at a time, however many tags a post has.
    """
    tags = F.array_sort(F.array_distinct(F.filter("hashtags", lambda t: t.isNotNull() & (t != ""))))
    sets = (filter_language(filter_taggable(posts), lang).groupBy(tags.alias("tags")).agg(F.count(F.lit(1)).alias("posts"))
            .where(F.size("tags") > 0))
    used = sets.select("posts", "tags", F.posexplode("tags").alias("at", "tag_a"))
    pairs = used.select("posts", "tag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("tag_b"))
    both = pairs.groupBy("tag_a", "tag_b").agg(F.sum("posts").alias("posts"))
    alone = used.groupBy("tag_a").agg(F.sum("posts").alias("posts_a"))
    other = alone.select(F.col("tag_a").alias("tag_b"), F.col("posts_a").alias("posts_b"))
    overlap = F.col("posts") / (F.col("posts_a") + F.col("posts_b") - F.col("posts"))
    return both.join(alone, "tag_a").join(other, "tag_b").select(
        "tag_a", "tag_b", "posts", "posts_a", "posts_b", overlap.alias("overlap"))


def window_hashtag_counts(posts: DataFrame, size_s: int = 60, time_col: str = "ts") -> DataFrame:
    """Occurrences per ``(window, hashtag, language)`` for tumbling windows of ``size_s``."""
    from postwave.operators.windows import windowed_counts

    return windowed_counts(explode_hashtags(posts), time_col, size_s, keys=["hashtag", "language"])


def hashtag_table_audit(items: DataFrame) -> DataFrame:
    """Stored rows whose counter disagrees with their id list, or whose list repeats an id."""
    audited = items.select(
        "hashtag", "language", "counter",
        F.size("tweet_ids").cast("bigint").alias("list_size"),
        F.size(F.array_distinct("tweet_ids")).cast("bigint").alias("distinct_ids"),
    )
    return audited.where(
        (F.col("counter") != F.col("list_size")) | (F.col("distinct_ids") < F.col("list_size"))
    )


def top_hashtags(table: DataFrame, lang: str, k: int = 10, count: str = "count") -> DataFrame:
    """The ``k`` rows of ``lang`` (exact) with the highest ``count``; ties by hashtag."""
    rows = filter_language(table.select("hashtag", "language", F.col(count).alias("count")), lang)
    return top_k(rows, ["hashtag"], k).select("rank", "hashtag", "language", "count")


def top_hashtags_per_language(table: DataFrame, k: int = 10, count: str = "count") -> DataFrame:
    """The ``k`` most-used hashtags of every language of the table."""
    rows = table.select("hashtag", "language", F.col(count).alias("count"))
    return top_k_per_group(rows, ["language"], ["hashtag"], k).select("language", "rank", "hashtag", "count")


# ---------------------------------------------------------------- durable table


def create_hashtag_store(items: DataFrame, store: str) -> None:
    """Start a store from a stored hashtag table (``counter`` and ``tweet_ids``).

    Does nothing when the store already lists its starting table; a starting
    table left unfinished by a failed write is written again.
    """
    spark = items.sparkSession
    if has_source(spark, store, BASE_SOURCE):
        return
    counts = items.select("hashtag", "language", F.col("counter").cast("bigint").alias("count"))
    ids = items.select("hashtag", "language", F.explode("tweet_ids").alias("tweet_id"))
    counts.write.mode("overwrite").parquet(f"{store}/counts/source={BASE_SOURCE}")
    ids.write.mode("overwrite").parquet(f"{store}/ids/source={BASE_SOURCE}")
    commit_source(spark, store, BASE_SOURCE)


def upsert_hashtags(posts: DataFrame, store: str, batch_identity: str) -> None:
    """Add one batch of stream posts to the store under ``batch_identity``.

    New keys start at zero; known keys add the batch's occurrences and ids.
    An identity that the store already lists changes nothing, so a retried
    batch is applied once and readers never miss it meanwhile.  The batch
    becomes visible to readers when both of its folders are written.
    """
    spark = posts.sparkSession
    source = source_name(batch_identity)
    if has_source(spark, store, source):
        return
    _write_batch(posts, store, source)
    commit_source(spark, store, source)


def replace_hashtags(posts: DataFrame, store: str, batch_identity: str) -> None:
    """Put one batch that may still grow into the store, instead of what it held under ``batch_identity``.

    Readers see the earlier contribution until the new one is complete.
    """
    spark = posts.sparkSession
    fixed = source_name(batch_identity)
    growing = f"{GROWING_PREFIX}{fixed}"
    # The last 33 characters are a dash and the run's own name.
    earlier = checkpointed(current_sources(spark, store).where(
        (F.col("source") == fixed) | (F.expr("left(source, length(source) - 33)") == growing)))
    source = f"{growing}-{uuid.uuid4().hex}"
    _write_batch(posts, store, source)
    commit_source(spark, store, source, earlier.select(F.col("source").alias("replaced")))


def _write_batch(posts: DataFrame, store: str, source: str) -> None:
    """Write the folders of ``source``, which readers don't see before it is listed."""
    spark = posts.sparkSession
    ids_path, counts_path = f"{store}/ids/source={source}", f"{store}/counts/source={source}"
    ids = explode_hashtags(posts).select("hashtag", "language", "tweet_id")
    ids.sortWithinPartitions("language", "hashtag").write.mode("overwrite").parquet(ids_path)
    # counted from the ids just written, so the batch's rows are exploded once
    written = spark.read.parquet(ids_path)
    counts = written.groupBy("hashtag", "language").agg(F.count(F.lit(1)).alias("count"))
    counts.write.mode("overwrite").parquet(counts_path)


def compact_hashtag_store(spark: SparkSession, store: str) -> None:
    """Merge the store's sources into one, sorted so that a key's posts lie in few files.

    Batches that may still grow stay apart, so that a later run can replace them.

    Readers see the old sources until the merged one is listed, and batches
    applied before are still known, so a replay of one changes nothing.  Run it
    while no stream writes to the store.  The old folders are left to the
    owner of the store, who may remove those that no query reads any more.
    """
    sources = checkpointed(current_sources(spark, store).where(~F.col("source").startswith(GROWING_PREFIX)))
    if sources.count() < 2:
        return
    merged = f"merged-{uuid.uuid4().hex}"
    order = ["language", "hashtag"]
    ids = read_hashtag_ids(spark, store, sources).repartitionByRange(*order, "tweet_id").sortWithinPartitions(*order)
    ids.write.parquet(f"{store}/ids/source={merged}")
    read_hashtag_counts(spark, store, sources).write.parquet(f"{store}/counts/source={merged}")
    commit_source(spark, store, merged, sources.select(F.col("source").alias("replaced")))


def _listed(spark: SparkSession, store: str, part: str, schema: StructType, sources: DataFrame | None) -> DataFrame:
    rows = spark.read.schema(schema).parquet(f"{store}/{part}")
    return rows.join(current_sources(spark, store) if sources is None else sources, "source", "left_semi")


def read_hashtag_counts(spark: SparkSession, store: str, sources: DataFrame | None = None) -> DataFrame:
    """Current ``(hashtag, language, count)`` of every key of the store, or of some of its ``sources``."""
    parts = _listed(spark, store, "counts", COUNTS_SCHEMA, sources)
    return parts.groupBy("hashtag", "language").agg(F.sum("count").cast("bigint").alias("count"))


def read_hashtag_ids(spark: SparkSession, store: str, sources: DataFrame | None = None) -> DataFrame:
    """Every stored ``(hashtag, language, tweet_id)`` occurrence of the store, or of some of its ``sources``."""
    return _listed(spark, store, "ids", IDS_SCHEMA, sources).select("hashtag", "language", "tweet_id")


def read_hashtag_table(spark: SparkSession, store: str) -> DataFrame:
    """The store in list form: ``(hashtag, language, count, tweet_ids)``.

    ``tweet_ids`` holds every stored id of the key, sorted, duplicates kept;
    keys without ids get an empty list.
    """
    counts = read_hashtag_counts(spark, store)
    ids = merge_tweet_ids(read_hashtag_ids(spark, store))
    return (
        counts.join(ids, ["hashtag", "language"], "left")
        .select(
            "hashtag", "language", "count",
            F.coalesce(F.col("tweet_ids"), F.array().cast("array<bigint>")).alias("tweet_ids"),
        )
    )


def hashtag_posts(spark: SparkSession, store: str, hashtag: str, lang: str) -> DataFrame:
    """The ids stored for one ``(hashtag, lang)`` key, one row per occurrence."""
    ids = read_hashtag_ids(spark, store)
    return ids.where((F.col("hashtag") == F.lit(hashtag)) & (F.col("language") == F.lit(lang))).select("tweet_id")
