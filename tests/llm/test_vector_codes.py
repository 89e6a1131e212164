"""Vector codes against plain Lloyd rounds that compare every part with every entry; vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from postwave.llm.vector_codes import PARTS, SCALE, Tree, _entry_tree, compress_vectors, nearest

ROWS = "vec_id long, embedding array<double>, label int, error string, ids int"


def made(spark, vectors, ids=None):
    rows = [(i if ids is None else ids[i], v, i % 3 or None, "x", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, ROWS).repartition(3)


def plain_rounds(vectors, entries, rounds):
    values = np.array([[math.floor(SCALE * x) for x in v] for v in vectors])
    codes, errors, books = [], 0, []
    for part in np.split(values, PARTS, 1):
        book = part[:entries].copy()
        near = lambda: ((part[:, None] - book[None])**2).sum(2).argmin(1)
        for _ in range(rounds):
            found = near()
            for e in set(found.tolist()):
                book[e] = part[found == e].sum(0) // (found == e).sum()
        codes.append(near())
        errors = errors + ((part - book[codes[-1]])**2).sum(1)
        books.append(book)
    return np.stack(codes, 1).tolist(), errors.tolist(), np.stack(books)


@pytest.mark.parametrize(("count", "entries", "spread"), [(700, 16, 0.02), (400, 11, 1.0), (5, 16, 1.0), (300, 1, 1.0)])
def test_codes_equal_plain_rounds(spark, count, entries, spread):
    chosen = random.Random(count)
    centres = [[chosen.uniform(-1, 1) for _ in range(8)] for _ in range(6)]
    vectors = [[x + chosen.gauss(0, spread) for x in chosen.choice(centres)] for _ in range(count)]
    vectors[count // 2:count // 2 + 3] = vectors[:1] * 3  # repeated vectors tie
    odd = [None, [None] + [0.0] * 7, [math.nan] * 8, [math.inf] + [0.0] * 7]
    coded, books = compress_vectors(made(spark, vectors + odd), entries=entries, rounds=3)
    codes, errors, want = plain_rounds(vectors, entries, 3)
    assert {r.vec_id: (r.code, r.error, r.label) for r in coded.collect()} == {
        i: (codes[i], errors[i], i % 3 or None) for i in range(count)}
    assert (books == want).all()


def test_close_groups_are_assigned_by_their_trees():
    chosen = np.random.default_rng(4)
    entries = chosen.integers(-1000, 1000, (13, 4)).astype(float)
    parts = np.repeat(entries, 100, 0) + chosen.integers(-3, 4, (1300, 4))
    tree = Tree(parts, 5)
    found, sums = nearest(tree, _entry_tree(entries))
    assert (found == tree.order // 100).all()
    assert (sums[:13, :-1] == parts.reshape(13, 100, 4).sum(1)).all() and (sums[:13, -1] == 100).all()


def test_null_ids_and_unusable_vectors(spark):
    coded, _ = compress_vectors(made(spark, [[0.5] * 4, [0.25] * 4], ids=[None, None]))
    assert [(r.vec_id, r.error) for r in coded.collect()] == [(None, 0)] * 2
    for vectors in ([[1.0] * 4, [1.0] * 8], [[1.0] * 5], [[1e30] * 4]):
        with pytest.raises(Exception, match="vectors"):
            compress_vectors(made(spark, vectors))[0].collect()
    for vectors in ([], [None]):
        coded, books = compress_vectors(made(spark, vectors) if vectors else spark.createDataFrame([], ROWS))
        assert coded.count() == 0 and books.size == 0
