"""Streams over landed files: results equal the batch result, also across a restart."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from postwave.operators import hashtags as hashtag_ops
from postwave.operators.windows import windowed_counts
from postwave.schemas import STREAM_POST
from postwave.sources.stream import read_post_stream
from postwave.streaming import jobs
from postwave.streaming.jobs import WindowCountJob
from tests.conftest import df_rows

T = dt.datetime(2025, 3, 14, 19, 0, 0)

ARROW = pa.schema([
    ("tweet_id", pa.int64()), ("user_name", pa.string()), ("language", pa.string()),
    ("hashtags", pa.list_(pa.string())), ("ts", pa.timestamp("us", tz="UTC")),
    ("received_at", pa.timestamp("us", tz="UTC")),
])

# Made-up stream records: two landings, with a late row, a repeated row, null and empty names.
FIRST = [
    (1, "ana", "en", ["x", "y"], 1.0, 1.5),
    (2, "bob", "es", None, 3.0, 3.2),
    (3, "", "en", ["x"], 21.0, 21.1),
    (4, None, None, [], 22.0, 22.5),
]
SECOND = [
    (5, "ana", "EN", ["X"], 2.0, 300.0),   # arrives late, into an early window
    (5, "ana", "EN", ["X"], 2.0, 300.0),   # repeated delivery
    (6, "cid", "en", ["x", "x"], 45.0, 46.0),
]


def land(folder: str, name: str, rows) -> None:
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*[
        (tid, user, lang, tags, T.replace(tzinfo=dt.timezone.utc) + dt.timedelta(seconds=ts),
         T.replace(tzinfo=dt.timezone.utc) + dt.timedelta(seconds=rec))
        for tid, user, lang, tags, ts, rec in rows
    ]))
    table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, ARROW)], schema=ARROW)
    pq.write_table(table, os.path.join(folder, name))


def batch_of(spark, rows):
    return spark.createDataFrame(
        [(tid, user, lang, tags, T + dt.timedelta(seconds=ts), T + dt.timedelta(seconds=rec))
         for tid, user, lang, tags, ts, rec in rows], STREAM_POST)


def test_window_counts_resume_after_restart(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    job = WindowCountJob(20, keys=["language"])
    land(landing, "a.parquet", FIRST)
    job.run(read_post_stream(spark, landing), out, ckpt)
    land(landing, "b.parquet", SECOND)
    job.run(read_post_stream(spark, landing), out, ckpt)
    job.run(read_post_stream(spark, landing), out, ckpt)  # nothing new: no change
    got = job.read(spark, out, STREAM_POST)
    want = windowed_counts(batch_of(spark, FIRST + SECOND), "ts", 20, keys=["language"])
    assert df_rows(got) == df_rows(want.select(*got.columns))


def test_running_counts_resume_after_restart(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    land(landing, "a.parquet", FIRST)
    jobs.run_running_counts(jobs.running_user_counts(read_post_stream(spark, landing)), out, ckpt)
    land(landing, "b.parquet", SECOND)
    jobs.run_running_counts(jobs.running_user_counts(read_post_stream(spark, landing)), out, ckpt)
    schema = jobs.running_user_counts(spark.createDataFrame([], STREAM_POST)).schema
    got = jobs.read_running_counts(spark, out, ["user_name", "language"], schema)
    assert {(r.user_name, r.language): r["count"] for r in got.collect()} == {
        ("ana", "en"): 1, ("bob", "es"): 1, ("", "en"): 1, ("ana", "EN"): 2, ("cid", "en"): 1,
    }


def test_landing_is_exactly_once_across_restarts(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    land(landing, "a.parquet", FIRST)
    jobs.land_posts(read_post_stream(spark, landing), out, ckpt)
    land(landing, "b.parquet", SECOND)
    jobs.land_posts(read_post_stream(spark, landing), out, ckpt)
    jobs.land_posts(read_post_stream(spark, landing), out, ckpt)
    assert df_rows(spark.read.parquet(out)) == df_rows(batch_of(spark, FIRST + SECOND))


def test_language_export_keeps_exact_code_only(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    land(landing, "a.parquet", FIRST + SECOND)
    jobs.export_language(read_post_stream(spark, landing), "en", out, ckpt)
    assert sorted(r.tweet_id for r in spark.read.parquet(out).collect()) == [1, 3, 6]


def test_hashtag_stream_replay_and_new_checkpoint(spark, scratch_dir):
    landing, store = f"{scratch_dir}/landing", f"{scratch_dir}/store"
    items = spark.createDataFrame([("x", "en", 10, [100], T)],
                                  "hashtag string, language string, counter long, tweet_ids array<long>, updated_at timestamp")
    hashtag_ops.create_hashtag_store(items, store)
    land(landing, "a.parquet", FIRST)
    jobs.stream_hashtags(read_post_stream(spark, landing), store, f"{scratch_dir}/ckpt1")
    land(landing, "b.parquet", SECOND)
    jobs.stream_hashtags(read_post_stream(spark, landing), store, f"{scratch_dir}/ckpt1")
    after_one = {(r.hashtag, r.language): (r["count"], list(r.tweet_ids))
                 for r in hashtag_ops.read_hashtag_table(spark, store).collect()}
    assert after_one == {("x", "en"): (14, [1, 3, 6, 6, 100]), ("y", "en"): (1, [1]), ("X", "EN"): (2, [5, 5])}
    jobs.stream_hashtags(read_post_stream(spark, landing), store, f"{scratch_dir}/ckpt2")
    counts = {(r.hashtag, r.language): r["count"] for r in hashtag_ops.read_hashtag_counts(spark, store).collect()}
    assert counts == {("x", "en"): 18, ("y", "en"): 2, ("X", "EN"): 4}


def test_leaderboard_after_every_trigger_equals_exact_ranking(spark, scratch_dir):
    import random

    from pyspark.sql import functions as F

    from postwave.operators.ranking import top_k
    from postwave.streaming.leaderboard import Leaderboard

    rng = random.Random(5)
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    batches = []
    for b in range(4):
        # made-up users; later files push new users past earlier leaders, with ties
        names = [f"u{rng.randint(0, 12 + 4 * b)}" for _ in range(40)]
        rows = [(b * 100 + i, name, rng.choice(["en", "EN"]), None, float(i), float(b * 100 + i)) for i, name in enumerate(names)]
        batches.append(rows)
        land(landing, f"part-{b}.parquet", rows)
        stamp = 1_700_000_000 + b  # files are picked up in modification-time order
        os.utime(f"{landing}/part-{b}.parquet", (stamp, stamp))
    build = jobs.running_user_counts
    board = Leaderboard(spark, f"{scratch_dir}/board", build(spark.createDataFrame([], STREAM_POST)).schema,
                        ["user_name", "language"], 5)
    stream = spark.readStream.schema(STREAM_POST).option("maxFilesPerTrigger", "1").parquet(landing)
    jobs.run_running_counts(build(stream), out, ckpt, on_batch=board.updater())
    boards = spark.read.parquet(f"{scratch_dir}/board")
    seen = []
    for b, rows in enumerate(batches):
        seen += rows
        exact = top_k(build(batch_of(spark, seen)), ["user_name", "language"], 5)
        got = boards.where(F.col("batch_id") == b).select("user_name", "language", "count", "rank")
        assert df_rows(got) == df_rows(exact.select("user_name", "language", "count", "rank"))


def test_user_counts_ignore_case_for_the_filter_but_keep_exact_pairs(spark):
    # made-up stream records: one name in two spellings of a code, empty, spaces-only and null names
    rows = [(1, "ana", "en", None, 1.0, 1.0), (2, "ana", "EN", None, 2.0, 2.0), (3, "", "en", None, 3.0, 3.0),
            (4, "  ", "en", None, 4.0, 4.0), (5, None, "en", None, 5.0, 5.0), (6, "bob", None, None, 6.0, 6.0),
            (7, "bob", "es", None, 7.0, 7.0)]
    counts = jobs.language_user_counts(batch_of(spark, rows), "en")
    assert {(r.user_name, r.language): r["count"] for r in counts.collect()} == {
        ("ana", "en"): 1, ("ana", "EN"): 1, ("  ", "en"): 1,
    }
    everyone = jobs.running_user_counts(batch_of(spark, rows))
    assert {(r.user_name, r.language) for r in everyone.collect()} == {
        ("ana", "en"), ("ana", "EN"), ("", "en"), ("  ", "en"), ("bob", None), ("bob", "es"),
    }


def test_snapshot_then_newer_batches_equals_the_full_changelog(spark, scratch_dir):
    from postwave.streaming.runner import read_changelog, snapshot_changelog

    landing, out, ckpt, snaps = (f"{scratch_dir}/{n}" for n in ("landing", "out", "ckpt", "snaps"))
    build = jobs.running_user_counts
    schema = build(spark.createDataFrame([], STREAM_POST)).schema
    keys = ["user_name", "language"]
    land(landing, "a.parquet", FIRST)
    jobs.run_running_counts(build(read_post_stream(spark, landing)), out, ckpt)
    assert snapshot_changelog(spark, out, schema, keys, snaps) == 0
    land(landing, "b.parquet", SECOND)
    jobs.run_running_counts(build(read_post_stream(spark, landing)), out, ckpt)
    full = read_changelog(spark, out, schema, keys)
    combined = read_changelog(spark, out, schema, keys, snapshots=snaps)
    assert df_rows(combined) == df_rows(full)
    assert {(r.user_name, r.language): r["count"] for r in combined.collect()}[("ana", "EN")] == 2


def test_a_new_checkpoint_starts_its_own_counts_and_board(spark, scratch_dir):
    from postwave.streaming.leaderboard import Leaderboard

    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    build, keys = jobs.running_user_counts, ["user_name", "language"]
    schema = build(spark.createDataFrame([], STREAM_POST)).schema
    board = Leaderboard(spark, f"{scratch_dir}/board", schema, keys, 1)

    def run(checkpoint):
        jobs.run_running_counts(build(read_post_stream(spark, landing)), out, checkpoint, on_batch=board.updater())
        counts = {(r.user_name, r.language): r["count"] for r in jobs.read_running_counts(spark, out, keys, schema).collect()}
        return counts, [(r.user_name, r.language, r["count"]) for r in board.current().collect()]

    land(landing, "a.parquet", FIRST)
    run(ckpt)
    land(landing, "b.parquet", SECOND)
    want = ({("ana", "en"): 1, ("bob", "es"): 1, ("", "en"): 1, ("ana", "EN"): 2, ("cid", "en"): 1}, [("ana", "EN", 2)])
    assert run(ckpt) == want
    # both landings in batch 0 of another run, whose batch 1 is still to come
    assert run(f"{scratch_dir}/other") == want
    os.rename(ckpt, f"{scratch_dir}/old")
    land(landing, "c.parquet", SECOND[:1])
    assert run(ckpt)[0][("ana", "EN")] == 3


def test_a_snapshot_taken_twice_stays_readable(spark, scratch_dir):
    from postwave.streaming.runner import read_changelog, snapshot_changelog

    landing, out, ckpt, snaps = (f"{scratch_dir}/{n}" for n in ("landing", "out", "ckpt", "snaps"))
    build, keys = jobs.running_user_counts, ["user_name", "language"]
    schema = build(spark.createDataFrame([], STREAM_POST)).schema
    assert snapshot_changelog(spark, out, schema, keys, snaps) is None
    land(landing, "a.parquet", FIRST)
    jobs.run_running_counts(build(read_post_stream(spark, landing)), out, ckpt)
    assert snapshot_changelog(spark, out, schema, keys, snaps) == snapshot_changelog(spark, out, schema, keys, snaps) == 0
    assert df_rows(read_changelog(spark, out, schema, keys, snaps)) == df_rows(read_changelog(spark, out, schema, keys))


def test_rankings_of_small_streams_worked_out_by_hand(spark, scratch_dir):
    from postwave.plans import streams

    # made-up posts: a tie, a repeated row, a null language, an empty name and two spellings of a code
    rows = [(1, "ana", "en", ["b", "a"], 1.0, 1.0), (1, "ana", "en", ["b", "a"], 1.0, 2.0), (2, "bob", "EN", ["c"], 3.0, 3.0),
            (3, "", "en", ["c"], 61.0, 61.0), (4, "cid", None, ["c"], 4.0, 4.0), (5, "bob", "EN", None, 5.0, 5.0)]
    land(f"{scratch_dir}/stream_posts.parquet", "a.parquet", rows)
    users = streams.top_users_per_language(spark, scratch_dir, k=1).collect()
    assert [(r.lang_group, r["rank"], r.user_name, r.language, r["count"]) for r in users] == [("en", 1, "ana", "en", 2)]
    tags = streams.trending_hashtags(spark, scratch_dir, k=1).collect()
    assert {((r.window_start - T).seconds, r.language, r["rank"], r.hashtag, r["count"]) for r in tags} == {
        (0, "en", 1, "a", 2), (0, "EN", 1, "c", 1), (60, "en", 1, "c", 1)}


def test_window_boards_after_every_trigger_equal_exact_rankings(spark, scratch_dir):
    import random

    from pyspark.sql import functions as F

    from postwave.operators.windows import top_k_per_window, windowed_counts
    from postwave.streaming.leaderboard import Leaderboard

    rng = random.Random(9)
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    batches = []
    for b in range(3):
        # made-up posts spread over three 20-second windows, late rows included
        rows = [(b * 100 + i, "u", rng.choice(["en", "es", "fr", "de"]), None, rng.uniform(0, 60), float(b * 100 + i))
                for i in range(30)]
        batches.append(rows)
        land(landing, f"p{b}.parquet", rows)
        stamp = 1_700_000_000 + b
        os.utime(f"{landing}/p{b}.parquet", (stamp, stamp))
    job = WindowCountJob(20, keys=["language"])
    counts_schema = job.aggregate(spark.createDataFrame([], STREAM_POST)).schema
    board = Leaderboard(spark, f"{scratch_dir}/board", counts_schema, ["language"], 2,
                        group=["window_start", "window_end"])
    stream = spark.readStream.schema(STREAM_POST).option("maxFilesPerTrigger", "1").parquet(landing)
    job.run(stream, out, ckpt, on_batch=board.updater())
    exact = top_k_per_window(windowed_counts(batch_of(spark, sum(batches, [])), "ts", 20, keys=["language"]), 2,
                             key="language")
    got = board.current().select("window_start", "window_end", "rank", "language", "count")
    assert df_rows(got) == df_rows(exact)
    first = top_k_per_window(windowed_counts(batch_of(spark, batches[0]), "ts", 20, keys=["language"]), 2,
                             key="language")
    after_first = spark.read.parquet(f"{scratch_dir}/board").where(F.col("batch_id") == 0)
    assert df_rows(after_first.select(*first.columns)) == df_rows(first)


def test_hashtag_runs_tell_what_they_added(spark, scratch_dir):
    landing, store, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/store", f"{scratch_dir}/ckpt"
    items = spark.createDataFrame([("x", "en", 10, [100], T)],
                                  "hashtag string, language string, counter long, tweet_ids array<long>, updated_at timestamp")
    hashtag_ops.create_hashtag_store(items, store)
    run = lambda: tuple(jobs.add_landed_hashtags(spark, landing, store, checkpoint).values())
    land(landing, "a.parquet", FIRST)
    assert run() == (4, 3, 1, 2, 13)
    assert run() == (0, 0, 0, 2, 13)
    land(landing, "b.parquet", SECOND)
    assert run() == (3, 4, 1, 3, 17)
