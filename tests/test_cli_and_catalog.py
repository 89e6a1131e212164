"""The job catalog, the command line and the console report."""

from __future__ import annotations

import datetime as dt

from postwave.__main__ import main
from postwave.plans.catalog import JOB_NAMES, jobs
from postwave.plans.reference_sql import reference_sql
from postwave.schemas import STREAM_POST
from postwave.streaming.jobs import running_user_counts
from postwave.streaming.report import report_stream


def test_catalog_names_are_unique_and_resolve():
    assert len(JOB_NAMES) == len(set(JOB_NAMES))
    assert set(jobs()) == set(JOB_NAMES)
    assert set(reference_sql()) <= set(JOB_NAMES)


def test_command_line_runs_a_job(spark, table_dir, capsys):
    main(["top_hashtags", table_dir, "--show", "3"])
    out = capsys.readouterr().out
    assert "rank" in out and "hashtag" in out


def test_command_line_passes_parameters(spark, table_dir, capsys):
    main(["top_hashtags", table_dir, "--param", "lang=es", "--param", "k=2"])
    lines = [line for line in capsys.readouterr().out.splitlines() if line.startswith("|") and "es" in line]
    assert len(lines) == 2


def test_console_report_prints_label_and_rows(spark, scratch_dir, capsys):
    t = dt.datetime(2025, 3, 14, 19, 0, 0)
    landing = f"{scratch_dir}/landing"
    # made-up stream records for the test
    records = spark.createDataFrame([(1, "ana", "en", None, t, t), (2, "ana", "en", None, t, t)], STREAM_POST)
    records.write.parquet(landing)
    stream = spark.readStream.schema(STREAM_POST).parquet(landing)
    report_stream(running_user_counts(stream), f"{scratch_dir}/ckpt", n=5, label="Top users",
                  output_mode="complete", order=["user_name"])
    out = capsys.readouterr().out
    assert "Time: " in out and "Top users" in out and "('ana', 'en', 2)" in out


def test_a_stream_run_again_goes_on_with_new_files(spark, scratch_dir, capsys):
    t = dt.datetime(2025, 3, 14, 19, 0, 0)
    for users in (["ana", "ana", "bob"], ["ana", "eve"], []):
        # made-up stream records for the test
        rows = [(i, name, "en", ["x"], t, t) for i, name in enumerate(users)]
        spark.createDataFrame(rows, STREAM_POST).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/stream_posts.parquet")
        for job_name in ("running_user_counts", "stream_top_users"):
            main([job_name, scratch_dir, "--output", f"{scratch_dir}/out"])
            cells = [{c.strip() for c in line.split("|")} for line in capsys.readouterr().out.splitlines()]
            assert any({"ana", "3" if len(users) != 3 else "2"} <= row for row in cells)
            assert any({"bob", "1"} <= row for row in cells)
