"""Token alignment against a version that compares every token with every other; texts are made up for the tests."""

from __future__ import annotations

import os
import tracemalloc
from collections import Counter

import pytest

from postwave.llm.token_alignment import Aligner, ByteLevelVocabulary, PieceVocabulary, align_tokens

TEXTS = [
    "Plain words, and more plain words.", "Plain words, and more plain words.", "", None, " ", "\n\n  two  gaps\t", "naïve café — 漢字 и кириллица",
    "🧑‍🚀 astronaut 👩🏽‍🔬", "𝒳𝒴 math", "a special <|endoftext|> string </s> <0x41>", "a lower one eighth block ▁ is a space to one tokenizer",
    "x" * 3000, "é decomposed", "\x00\x01 controls", "word " * 2000,
]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return ByteLevelVocabulary(f"{folder}/byte_bpe_50k.json"), PieceVocabulary(f"{folder}/piece_bpe_32k.model")


def spans(ids, tokens):
    at, found = 0, []
    for i in ids:
        found.append((i, at, at + len(tokens[i])))
        at += len(tokens[i])
    return found


def brute_force(texts, first, second):
    first.open()
    second.open()
    links, groups, counts = [], [], Counter()
    for text in texts:
        a = first.tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.processor.encode(text or "")
        whole = b"".join(first.tokens[i] for i in a) == b"".join(second.tokens[i] for i in b) == (" " + (text or "")).encode()
        a, b = (spans(a, first.tokens), spans(b, second.tokens)) if text and whole else ([], [])
        links.append([(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e])
        counts.update(set(links[-1]))
        written, start = [], 0
        for cut in sorted({e for *_, e in a} & {e for *_, e in b}):
            written.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in (a, b)))
            start = cut
        groups.append((len(a), len(b), ";".join(written)))
    highest = {i: max(c for (k, _), c in counts.items() if k == i) for i, _ in counts}
    return Counter((n_a, n_b, len(text.split(";")) if text else 0, len(found), sum(counts[x] == highest[x[0]] for x in found),
                    sum(counts[x] for x in found), text) for (n_a, n_b, text), found in zip(groups, links, strict=True))


@pytest.mark.parametrize("frequent_pairs", [1_000_000, 20, 0])
def test_alignment_equals_all_pairs_of_tokens(spark, vocabularies, frequent_pairs):
    rows = [(i // 2, text, 5, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, pair string").repartition(3)
    got = align_tokens(docs, *vocabularies, frequent_pairs=frequent_pairs)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert Counter(tuple(r)[1:] for r in got.collect()) == brute_force(TEXTS, *vocabularies)
    assert Counter(r.doc_id for r in got.collect()) == Counter(r[0] for r in rows)


def test_an_empty_table_has_no_alignments(spark, vocabularies):
    assert align_tokens(spark.createDataFrame([], "doc_id string, text string"), *vocabularies).count() == 0


def test_known_words_take_little_memory(vocabularies):
    """A worker knows hundreds of thousands of words at a time, next to everything else in an executor."""
    aligner = Aligner(*vocabularies)
    texts = [" ".join(f"w{i}" for i in range(start, start + 1000)) for start in range(100_000, 150_000, 1000)]
    tracemalloc.start()
    try:
        for _ in aligner.align(texts):
            pass
        held, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(aligner.words) == 50_000
    assert held < 250 * 50_000 and peak < 750 * 50_000
