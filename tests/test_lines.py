"""Reading landed files line by line with file and position."""

from __future__ import annotations

import gzip
import os
import re
from postwave.sources.lines import read_lines
from tests.conftest import plan_text


def write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        for line in lines:
            handle.write(line + "\n")


def test_positions_survive_split_files(spark, scratch_dir):
    root = f"{scratch_dir}/landing"
    big = [f"line {i} " + "x" * (i % 37) for i in range(3000)]
    big[10], big[11], big[500] = "", "   ", "carriage\rreturn"
    small = ["only", ""]
    write(f"{root}/day1/a.jsonl", big)
    write(f"{root}/day2/b.jsonl", small)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {(r.file_name, r.line_no): r.line for r in read_lines(spark, root, root=root).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = {("day1/a.jsonl", i + 1): line for i, line in enumerate(big)}
    want.update({("day2/b.jsonl", i + 1): line for i, line in enumerate(small)})
    assert got == want


def test_single_file_and_list_of_files(spark, scratch_dir):
    root = f"{scratch_dir}/landing"
    write(f"{root}/a.jsonl", ["one", "", "three"])
    write(f"{root}/b.jsonl", ["x"])
    single = read_lines(spark, f"{root}/a.jsonl", root=root).collect()
    assert sorted((r.file_name, r.line_no, r.line) for r in single) == [
        ("a.jsonl", 1, "one"), ("a.jsonl", 2, ""), ("a.jsonl", 3, "three"),
    ]
    both = read_lines(spark, [f"{root}/a.jsonl", f"{root}/b.jsonl"], root=root).collect()
    assert len(both) == 4 and ("b.jsonl", 1, "x") in {(r.file_name, r.line_no, r.line) for r in both}


def test_names_come_back_as_they_are_and_text_is_not_shuffled(spark, scratch_dir):
    root = f"{scratch_dir}/landing of+day%201"
    write(f"{root}/a b%c#+é.jsonl", ["one", "two"])
    with gzip.open(f"{root}/z.jsonl.gz", "wt", encoding="utf-8", newline="") as handle:
        handle.write("".join(f"row {i}\n" for i in range(5000)))
    lines = read_lines(spark, root, root=root)
    got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    want = {("a b%c#+é.jsonl", 1): "one", ("a b%c#+é.jsonl", 2): "two"}
    assert got == want | {("z.jsonl.gz", i + 1): f"row {i}" for i in range(5000)}
    exchanges = re.findall(r"\) (\w*Exchange)\b", plan_text(lines))
    assert set(exchanges) == {"BroadcastExchange"}
