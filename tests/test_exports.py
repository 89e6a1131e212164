"""Exports, quarantine and reports checked against their laws."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from postwave.plans import streams
from postwave.plans.catalog import job
from postwave.sinks.files import read_exported_posts


def made_up_lines(spark):
    # Made-up landed lines for the test: two files with valid, invalid and repeated posts.
    post = {"id": 11, "text": "hola", "lang": "es", "timestamp_ms": "5",
            "user": {"id": 1, "name": "Ana", "followers_count": 3}}
    other = dict(post, id=12, lang="en")
    rows = [
        ("a.jsonl", 1, json.dumps(post)), ("a.jsonl", 2, ""), ("a.jsonl", 3, json.dumps(post)),
        ("b.jsonl", 1, json.dumps(other)), ("b.jsonl", 2, '{"id": '),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_console_report_shows_every_live_ranking(spark, table_dir, capsys):
    report = streams.stream_console_report(spark, table_dir, shown=3).orderBy("batch_id", "line_no").collect()
    lines = [r.line for r in report]
    assert lines[1].startswith("Time: ")
    expected = []
    for name in ("languages_20s", "languages_60s", "users", "volume_15s", "volume_5s"):
        ranking = streams.live_rankings(spark, table_dir).where(F.col("report") == name).orderBy("rank").collect()[:3]
        expected += [f"{name} until {ranking[0].window_end}" if ranking[0].window_end else name]
        expected += [f"({r.name},{r['count']})" if r.name else f"({r['count']})" for r in ranking]
    assert lines[3:] == expected
    assert "Time: " in capsys.readouterr().out
