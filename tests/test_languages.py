"""Language filters, the lookup file and name joins."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from postwave.operators import languages
from postwave.operators.filters import filter_language, filter_language_ci
from postwave.sources.language_map import read_language_map
from tests.conftest import plan_text


def lookup(spark, lines):
    return read_language_map(spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string"))


def test_case_sensitive_and_insensitive_filters(spark):
    df = spark.createDataFrame([("EN",), ("en",), (None,), (" en",)], "language string")
    assert filter_language(df, "en").count() == 1
    assert filter_language_ci(df, "en").count() == 2


def test_lookup_fields_and_trailing_tabs(spark):
    rows = lookup(spark, ["1\ten\tEnglish", "2\tja\tJapanese\t日本語\t", "3\teu\tBasque\t"]).collect()
    assert [(r.code, r.language_name) for r in rows] == [("en", "English"), ("ja", "Japanese"), ("eu", "Basque")]


def test_short_lookup_line_fails_naming_it(spark):
    with pytest.raises((PySparkException, Py4JJavaError)) as err:
        lookup(spark, ["1\ten\tEnglish", "2\tes\t\t"]).collect()
    assert "language map line 2" in str(err.value)


def test_join_drops_unknown_doubles_duplicates_and_merges_names(spark):
    names = lookup(spark, ["1\tid\tIndonesian", "2\tin\tIndonesian", "3\tde\tGerman", "4\tde\tGerman"])
    posts = spark.createDataFrame([("id",), ("in",), ("de",), ("DE",), ("und",), (None,)], "language string")
    counts = {r.language_name: r.posts for r in languages.language_name_counts(posts, names).collect()}
    assert counts == {"Indonesian": 2, "German": 2}
    unmapped = {r.language: r.posts for r in languages.unmapped_language_codes(posts, names).collect()}
    assert unmapped == {"DE": 1, "und": 1, None: 1}


def test_lookup_is_broadcast(spark):
    names = lookup(spark, ["1\ten\tEnglish"])
    posts = spark.createDataFrame([("en",)] * 3, "language string")
    plan = plan_text(languages.join_language_names(posts, names))
    assert "BroadcastHashJoin" in plan
