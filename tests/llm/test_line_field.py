"""The field over lines against all labellings of short texts, and without labels."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from postwave.llm.line_quality import LineField, score_documents, train


def test_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(2)
    features, starts = rng.normal(size=(11, 3)), np.array([0, 1, 1, 6, 11])
    field = LineField(rng.normal(size=3), np.array([1.0, 2.0, 0.5]), rng.normal(size=(2, 2)))
    good, moves = field.marginals(features, starts)
    want, want_moves = np.zeros(11), np.zeros((2, 2))
    odds = features / field.scale @ field.weights
    for first, end in zip(starts[:-1], starts[1:], strict=True):
        labellings = list(product((0, 1), repeat=end - first))
        weight = np.array([np.exp(sum(odds[first + i] * y for i, y in enumerate(ys)) + sum(field.moves[a, b] for a, b in zip(ys, ys[1:])))
                           for ys in labellings])
        for ys, share in zip(labellings, weight / weight.sum(), strict=True):
            want[first:end] += share * np.array(ys)
            for a, b in zip(ys, ys[1:]):
                want_moves[a, b] += share
    assert good == pytest.approx(want) and moves == pytest.approx(want_moves)


def test_without_labels_every_text_is_undecided(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, ""), (3, None)], "doc_id long, text string")
    field = train(spark.createDataFrame([], "text string, quality int"))
    assert {r.doc_id: r.score for r in score_documents(docs, field).collect()} == {1: 0.5, 2: 0, 3: 0}
    assert score_documents(docs.limit(0), field).count() == 0
