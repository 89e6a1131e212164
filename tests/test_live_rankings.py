"""Live rankings after each of several triggers and a restart; posts are made up for the tests."""

from __future__ import annotations

import os
import random

import pandas as pd

from postwave.plans import streams
from postwave.schemas import STREAM_POST
from postwave.sources.stream import read_post_stream
from postwave.streaming import live
from tests.conftest import rows
from tests.test_streaming import land

LOOKUP = [(1, "en", "English"), (2, "es", "Spanish"), (3, "es", "Spanish"), (4, "EN", "English"), (5, "fr", "French")]


def test_every_trigger_and_a_restart_leave_exact_rankings(spark, scratch_dir):
    chosen = random.Random(11)
    landing, out, checkpoint = (f"{scratch_dir}/{n}" for n in ("stream_posts.parquet", "out", "checkpoint"))
    lookup = spark.createDataFrame(LOOKUP, "line_no long, code string, language_name string")
    pd.DataFrame({"line_no": [r[0] for r in LOOKUP], "line": [f"0\t{code}\t{name}" for _, code, name in LOOKUP]}).to_parquet(
        f"{scratch_dir}/language_map.parquet")
    for number, (start, end) in enumerate([(0, 50), (40, 75), (10, 70), (400, 401), (90, 140), (380, 441)]):
        # Late rows, a gap, and more users than the ranking holds.
        part = [(number * 100 + i, chosen.choice(["", None, *[f"u{k}" for k in range(40)]]), chosen.choice(["en", "EN", "es", "fr", "und", None]),
                 None, chosen.uniform(start, end), 1.0) for i in range(90)]
        land(landing, f"p{number}.parquet", part)
        os.utime(f"{landing}/p{number}.parquet", (1_700_000_000 + number,) * 2)
        if number == 2:
            continue  # two files, and two triggers, in the next run
        live.run_live_rankings(read_post_stream(spark, landing, max_files_per_trigger=1), lookup, out, checkpoint, echo=False)
        database = duck_over(scratch_dir)
        want = database.sql(streams.LIVE_RANKINGS_SQL).df()
        got = live.read_live_rankings(spark, out).toPandas()
        assert rows(got) == rows(want) and len(got) > 20
    sizes = [r["count"] for r in spark.read.parquet(f"{out}/counts").groupBy("batch_id").count().collect()]
    assert len(sizes) == 6 and max(sizes) <= 3 * 3 + 3 + 20


def duck_over(table_dir):
    import duckdb

    database = duckdb.connect()
    database.execute("SET TimeZone = 'UTC'")
    database.execute(f"CREATE VIEW stream_posts AS SELECT * FROM read_parquet('{table_dir}/stream_posts.parquet/*.parquet')")
    database.execute(f"CREATE VIEW language_map AS SELECT * FROM read_parquet('{table_dir}/language_map.parquet')")
    return database


def test_a_stream_without_posts_has_no_rankings(spark, scratch_dir):
    spark.createDataFrame([], STREAM_POST).coalesce(1).write.parquet(f"{scratch_dir}/landing")
    lookup = spark.createDataFrame(LOOKUP, "line_no long, code string, language_name string")
    live.run_live_rankings(read_post_stream(spark, f"{scratch_dir}/landing"), lookup, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    assert live.read_live_rankings(spark, f"{scratch_dir}/out").count() == 0
