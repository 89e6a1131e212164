"""Physical plans: pushdown, no Python in SQL paths, bounded shuffles."""

from __future__ import annotations

from postwave.operators import bigrams, retweets
from postwave.operators.filters import filter_language
from postwave.operators.parse import parse_extended_posts, parse_posts
from postwave.sources.tables import read_table, spread
from tests.conftest import plan_text


def raw_lines(spark, table_dir):
    return read_table(spark, table_dir, "post_lines")


def extended(spark, table_dir):
    return parse_extended_posts(raw_lines(spark, table_dir), keep=[])


def tree(plan: str) -> str:
    """The operator tree at the top of a formatted plan."""
    return plan.split("\n\n")[0]


def test_language_filter_needs_no_shuffle(spark, table_dir):
    plan = plan_text(filter_language(parse_posts(raw_lines(spark, table_dir)), "es"))
    assert "Exchange" not in plan
    assert "python" not in plan.lower()


def test_bigram_ranking_has_one_shuffle_and_a_partial_aggregate(spark, table_dir):
    plan = plan_text(bigrams.top_bigrams(extended(spark, table_dir), "en", 10))
    assert tree(plan).count("Exchange") == 1
    assert "partial_count" in plan
    assert "TakeOrderedAndProject" in plan
    assert "python" not in plan.lower()


def test_scan_reads_only_the_line_column(spark, table_dir):
    plan = plan_text(bigrams.top_bigrams(extended(spark, table_dir), "en", 10))
    assert "ReadSchema: struct<line:string>" in plan


def test_most_retweeted_needs_no_join(spark, table_dir):
    plan = plan_text(retweets.most_retweeted(extended(spark, table_dir), 10))
    assert "Join" not in tree(plan)
    assert tree(plan).count("Exchange") == 2


def test_spread_shuffles_only_small_scans(spark, table_dir):
    small = raw_lines(spark, table_dir)
    assert "RoundRobinPartitioning" in plan_text(spread(small, 64))
    assert "Exchange" not in tree(plan_text(spread(small, 1)))
