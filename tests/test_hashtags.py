"""Hashtag occurrences, counts and the durable hashtag table."""

from __future__ import annotations

import datetime as dt

from postwave.operators import hashtags
from postwave.plans import stream_tables
from postwave.schemas import STREAM_POST
from postwave.session import OUTPUT_DIR_KEY

T = dt.datetime(2025, 3, 14, 19, 0, 0)


def stream_rows(spark, rows):
    full = [(tid, "u", lang, tags, T, T) for tid, lang, tags in rows]
    return spark.createDataFrame(full, STREAM_POST)


def items(spark, rows):
    return spark.createDataFrame(
        [(h, lang, c, ids, T) for h, lang, c, ids in rows],
        "hashtag string, language string, counter long, tweet_ids array<long>, updated_at timestamp",
    )


def table(df):
    return {(r.hashtag, r.language): (r["count"], list(r.tweet_ids)) for r in df.collect()}


def test_counts_are_case_sensitive_and_keep_repeats(spark):
    posts = stream_rows(spark, [(7, "en", ["x", "x", "X", ""])])
    assert table(hashtags.hashtag_counts(posts)) == {("x", "en"): (2, [7, 7]), ("X", "en"): (1, [7])}


def test_posts_without_language_or_tags_give_nothing(spark):
    posts = stream_rows(spark, [(1, None, ["x"]), (2, "en", None), (3, "en", [])])
    assert hashtags.explode_hashtags(posts).count() == 0


def test_upsert_adds_to_stored_rows_and_replay_changes_nothing(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    hashtags.create_hashtag_store(items(spark, [("x", "en", 5, [3, 1]), ("old", "es", 2, [9, 9])]), store)
    batch = stream_rows(spark, [(7, "en", ["x", "new"]), (8, "en", ["x"])])
    hashtags.upsert_hashtags(batch, store, "run1-0")
    once = table(hashtags.read_hashtag_table(spark, store))
    hashtags.upsert_hashtags(batch, store, "run1-0")
    assert table(hashtags.read_hashtag_table(spark, store)) == once == {
        ("x", "en"): (7, [1, 3, 7, 8]),
        ("new", "en"): (1, [7]),
        ("old", "es"): (2, [9, 9]),
    }
    hashtags.upsert_hashtags(batch, store, "run2-0")
    assert table(hashtags.read_hashtag_table(spark, store))[("x", "en")] == (9, [1, 3, 7, 7, 8, 8])


def test_starting_table_is_written_once(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    hashtags.create_hashtag_store(items(spark, [("x", "en", 5, [1])]), store)
    hashtags.create_hashtag_store(items(spark, [("x", "en", 5, [1])]), store)
    assert table(hashtags.read_hashtag_table(spark, store)) == {("x", "en"): (5, [1])}


def test_two_batches_equal_their_union(spark, scratch_dir):
    base = items(spark, [("x", "en", 1, [1])])
    first = stream_rows(spark, [(7, "en", ["x"])])
    second = stream_rows(spark, [(8, "en", ["x", "y"])])
    split, joined = f"{scratch_dir}/a", f"{scratch_dir}/b"
    for store in (split, joined):
        hashtags.create_hashtag_store(base, store)
    hashtags.upsert_hashtags(first, split, "r-0")
    hashtags.upsert_hashtags(second, split, "r-1")
    hashtags.upsert_hashtags(first.unionByName(second), joined, "r-0")
    assert table(hashtags.read_hashtag_table(spark, split)) == table(hashtags.read_hashtag_table(spark, joined))


def test_single_key_lookup_and_ranking_read_counts_only(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    hashtags.create_hashtag_store(items(spark, [("VoteNow", "en", 2, [4, 4]), ("VoteNow", "EN", 1, [5])]), store)
    ids = sorted(r.tweet_id for r in hashtags.hashtag_posts(spark, store, "VoteNow", "en").collect())
    assert ids == [4, 4]
    top = hashtags.top_hashtags(hashtags.read_hashtag_counts(spark, store), "en", 10).collect()
    assert [(r.hashtag, r["count"]) for r in top] == [("VoteNow", 2)]


def test_audit_finds_miscounted_and_repeated_lists(spark):
    audit = hashtags.hashtag_table_audit(items(spark, [
        ("ok", "en", 2, [1, 2]), ("lost", "en", 3, [1, 2]), ("twice", "en", 2, [1, 1]),
    ]))
    assert {(r.hashtag, r.list_size, r.distinct_ids) for r in audit.collect()} == {("lost", 2, 2), ("twice", 2, 1)}


def test_unlisted_batch_folders_are_not_read(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    hashtags.create_hashtag_store(items(spark, [("x", "en", 1, [1])]), store)
    # a batch whose write stopped before it was listed in the manifest
    half = spark.createDataFrame([("x", "en", 5)], "hashtag string, language string, count long")
    half.write.parquet(f"{store}/counts/source=half-0")
    assert table(hashtags.read_hashtag_table(spark, store)) == {("x", "en"): (1, [1])}


def test_batch_names_never_collide(spark, scratch_dir):
    # Posts made up for the test.
    post = spark.createDataFrame([(1, "n", "en", ["a"], dt.datetime(2025, 3, 14), dt.datetime(2025, 3, 14))], STREAM_POST)
    items = spark.createDataFrame([("a", "en", 5, [7])], "hashtag string, language string, counter long, tweet_ids array<long>")
    store = scratch_dir + "/named"
    hashtags.create_hashtag_store(items, store)
    for name in ("day 1", "day:1", "day_1", "base", "day 1"):
        hashtags.upsert_hashtags(post, store, name)
    assert [r["count"] for r in hashtags.read_hashtag_counts(spark, store).collect()] == [9]


def test_merged_batches_keep_totals_and_stay_known(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    first, second = (stream_rows(spark, [(i, "en", ["a", "b"]) for i in ids]) for ids in ((1, 2), (2, 3)))
    hashtags.upsert_hashtags(first, store, "one")
    hashtags.upsert_hashtags(second, store, "two")
    want = {("a", "en"): (4, [1, 2, 2, 3]), ("b", "en"): (4, [1, 2, 2, 3])}
    for _ in range(2):
        hashtags.compact_hashtag_store(spark, store)
        assert table(hashtags.read_hashtag_table(spark, store)) == want
    hashtags.upsert_hashtags(first, store, "one")
    assert table(hashtags.read_hashtag_table(spark, store)) == want
    hashtags.upsert_hashtags(stream_rows(spark, [(4, "en", ["a"])]), store, "three")
    hashtags.compact_hashtag_store(spark, store)
    assert table(hashtags.read_hashtag_table(spark, store)) == want | {("a", "en"): (5, [1, 2, 2, 3, 4])}
    assert sorted(r.tweet_id for r in hashtags.hashtag_posts(spark, store, "a", "en").collect()) == [1, 2, 2, 3, 4]


def test_open_batch_takes_in_new_posts_on_each_run(spark, scratch_dir):
    stored = items(spark, [("x", "en", 1, [1])])
    stored.write.parquet(f"{scratch_dir}/hashtag_items.parquet")
    posts = f"{scratch_dir}/stream_posts.parquet"
    spark.conf.set(OUTPUT_DIR_KEY, f"{scratch_dir}/out")
    try:
        stream_rows(spark, [(2, "en", ["x"])]).write.parquet(posts)
        assert table(stream_tables.upsert_hashtags(spark, scratch_dir)) == {("x", "en"): (2, [1, 2])}
        assert table(stream_tables.upsert_hashtags(spark, scratch_dir)) == {("x", "en"): (2, [1, 2])}
        store = f"{scratch_dir}/out/upsert_hashtags"
        hashtags.upsert_hashtags(stream_rows(spark, [(9, "en", ["x"])]), store, "other")
        hashtags.compact_hashtag_store(spark, store)
        stream_rows(spark, [(3, "en", ["x", "y"])]).write.mode("append").parquet(posts)
        assert table(stream_tables.upsert_hashtags(spark, scratch_dir)) == {("x", "en"): (4, [1, 2, 3, 9]), ("y", "en"): (1, [3])}
    finally:
        spark.conf.unset(OUTPUT_DIR_KEY)
