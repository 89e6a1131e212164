"""Source mixes against targets worked out one source at a time; all rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from postwave.llm.mixing import cycled_weights, measured, mix_documents, plan_mix, with_copies

DOCS = "doc_id long, text string, source string, size long, target string, place long"
# Columns "size", "target" and "place" are there to clash with names that the operator uses.


def made(spark, rows):
    return spark.createDataFrame([(*row, 7, "x", 1) for row in rows], DOCS)


def targets(sizes, weights, share, most):
    """Share by weight, again and again, until no source gets more than it may."""
    wanted, full = share * sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in full}
        level = (wanted - sum(full.values())) / sum(rest.values()) if rest else 0
        above = {s: most * sizes[s] for s, w in rest.items() if level * w > most * sizes[s]}
        if not above:
            return full | {s: level * w for s, w in rest.items()}
        full |= above


@pytest.mark.parametrize("share", [0.3, 1.5, 1.99])
def test_every_source_comes_near_its_target(spark, share):
    chosen = random.Random(3)
    rows = [(i, " ".join(["w"] * chosen.randrange(40)), "big" if i % 3 else chosen.choice(["a", "é", "Z", None]), ) for i in range(900)]
    rows += [(900, None, "a"), (901, "", "silent"), (902, " \t\x0b\n", "silent")]
    documents = measured(made(spark, rows))
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [5, 2, 1] * 9, strict=False))
    want = targets(sizes, weights, share, 2)
    got = with_copies(documents, plan_mix(documents, cycled_weights(documents, [5, 2, 1]), share, 2)).collect()
    assert len(got) == len(rows)
    taken = Counter()
    for row in got:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(want[row.source])
        assert 0 <= row.copies <= 2 or row["size"] == 0
        taken[row.source] += row.copies * row["size"]
    assert all(abs(taken[s] - want[s]) <= 20 for s in sizes)


def test_larger_mixes_hold_smaller_ones_and_reruns_agree(spark):
    docs = made(spark, [(i, "one two three", "s") for i in range(300)])
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    mixes = [Counter(r.doc_id for r in mix_documents(docs, weights, share).collect()) for share in (0.2, 0.5, 0.5, 1.25)]
    assert [sum(m.values()) for m in mixes] == [60, 150, 150, 375]
    assert mixes[0] <= mixes[1] == mixes[2] <= mixes[3]
    other = Counter(r.doc_id for r in mix_documents(docs, weights, 0.5, seed=1).collect())
    assert sum(other.values()) == 150 and other != mixes[1]


def test_repeated_ids_are_taken_alike_and_unweighted_sources_are_not(spark):
    docs = made(spark, [(1, "a b", "s")] * 3 + [(None, "c d", "s"), (2, "e", "other")])
    weights = spark.createDataFrame([("s", 2.0)], "source string, weight double")
    mix = mix_documents(docs, weights, share=1.0)
    assert mix.columns == docs.columns
    counts = Counter(r.doc_id for r in mix.collect())
    assert 2 not in counts and counts[1] % 3 == 0


def test_an_empty_table_gives_an_empty_mix(spark):
    docs = made(spark, [])
    documents = measured(docs)
    assert with_copies(documents, plan_mix(documents, cycled_weights(documents, [1]))).count() == 0
    assert mix_documents(docs, cycled_weights(documents, [1])).count() == 0
