"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What speaks for either is its own form, that of
the lines around it and the state of its neighbours; forward-backward
marginals, weighted by the lines' length, give the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.llm.shingles import mixed, slices, word_hashes
from postwave.sources.tables import read_table

# The model is fitted on so many labelled documents at most, of at most so many lines and characters each.
TRAINING_DOCUMENTS = 4000
TRAINING_LINES = 200
TRAINING_CHARS = 50_000
TRAINING_STEPS = 400
LEARNING_RATE = 0.1
SHRINKAGE = 1e-3

CLASSES = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#*$%&|<>", "marks": b"!?.,;:"}


def _repeated(values: np.ndarray, owner: np.ndarray, later_only: bool = False) -> np.ndarray:
    """Whether the same value occurs again (or earlier, if ``later_only``) with the same owner."""
    key = mixed(values + mixed(owner.astype("uint64") + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    found = np.empty(len(key), bool)
    found[order] = np.append(False, same) | (np.append(same, False) if not later_only else False)
    return found


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with a word, the line's length in bytes and where each text's lines begin."""
    filled = pc.fill_null(texts, "")
    lines = pc.split_pattern(filled, "\n")
    flat = lines.flatten()
    parents = pc.list_parent_indices(lines).to_numpy()
    words, bounds = word_hashes(flat)
    counts = np.diff(bounds)
    with_words = counts > 0
    owner = np.repeat(parents, counts)

    triples = np.zeros(len(words), bool)
    if len(words) > 2:
        runs = words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7)
        again = _repeated(mixed(runs), owner[:-2]) & (owner[:-2] == owner[2:])
        for k in range(3):
            triples[k:len(words) - 2 + k] |= again
    sums = np.append(0, np.cumsum(triples))
    codes = pc.dictionary_encode(flat).indices.to_numpy().astype("uint64")

    flat = flat.cast(pa.large_string())
    offsets = np.frombuffer(flat.buffers()[1], "int64")[flat.offset:flat.offset + len(flat) + 1]
    data = flat.buffers()[2]
    bytes_ = np.frombuffer(data, "uint8")[:offsets[-1]] if data is not None else np.zeros(0, "uint8")
    size = np.diff(offsets)
    share = lambda chars: np.diff(np.append(0, np.cumsum(np.isin(bytes_, np.frombuffer(chars, "uint8"))))[offsets]) / np.maximum(size, 1)

    n = np.maximum(counts, 1)
    per_text = np.bincount(parents, counts, len(texts))
    own = np.stack([
        np.log1p(counts), np.log(np.maximum(size, 1) / n), *[np.sqrt(share(chars)) for chars in CLASSES.values()],
        _repeated(codes, parents, later_only=True).astype(float), np.diff(sums[bounds]) / n], 1)[with_words]
    parents = parents[with_words]
    starts = np.searchsorted(parents, np.arange(len(texts) + 1))
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[starts[:-1][starts[:-1] < len(own)]] = 0
    after[starts[1:][starts[1:] > 0] - 1] = 0
    features = np.concatenate([np.ones((len(own), 1)), own, before, after, np.log1p(per_text)[parents, None]], 1)
    return features, size[with_words], starts


@dataclass
class LineField:
    """Weights of the features for a good line, their scale, and the log-weights of (state, next state)."""

    weights: np.ndarray
    scale: np.ndarray
    moves: np.ndarray

    def marginals(self, features: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and the expected number of each move."""
        odds = np.clip(features / self.scale @ self.weights, -30, 30)
        local = np.stack([1 / (1 + np.exp(odds)), 1 / (1 + np.exp(-odds))], 1)
        moves = np.exp(self.moves)
        order = np.argsort(-np.diff(starts), kind="stable")
        first, sizes = starts[:-1][order], np.diff(starts)[order]
        forward, backward = local.copy(), np.ones_like(local)
        active = [first[:np.searchsorted(-sizes, -t, "left")] + t for t in range(int(sizes[0]) if len(sizes) else 0)]
        for at in active[:1]:
            forward[at] /= forward[at].sum(1, keepdims=True)
        for at in active[1:]:
            step = (forward[at - 1] @ moves) * local[at]
            forward[at] = step / step.sum(1, keepdims=True)
        expected = np.zeros((2, 2))
        for at in reversed(active[1:]):
            ahead = local[at] * backward[at]
            pair = forward[at - 1][:, :, None] * moves * ahead[:, None, :]
            expected += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
            step = ahead @ moves.T
            backward[at - 1] = step / step.sum(1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(1), expected


def fit(features: np.ndarray, starts: np.ndarray, good: np.ndarray) -> LineField:
    """Fit by gradient ascent on the likelihood; every line of a document has the document's label."""
    field = LineField(np.zeros(features.shape[1]), np.maximum(np.abs(features).mean(0), 1e-3), np.zeros((2, 2)))
    sizes = np.diff(starts)
    wanted = np.repeat(good, sizes).astype(float)
    stays = np.array([[np.maximum(sizes - 1, 0)[good == 0].sum(), 0], [0, np.maximum(sizes - 1, 0)[good == 1].sum()]], float)
    values = [field.weights, field.moves]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, TRAINING_STEPS + 1):
        chance, expected = field.marginals(features, starts)
        slopes = [(features / field.scale).T @ (wanted - chance) / len(wanted), (stays - expected) / len(wanted)]
        for v, slope, m, q in zip(values, slopes, mean, square, strict=True):
            slope = slope - SHRINKAGE * v
            m += 0.1 * (slope - m)
            q += 0.01 * (slope**2 - q)
            v += LEARNING_RATE * (m / (1 - 0.9**step)) / (np.sqrt(q / (1 - 0.99**step)) + 1e-8)
    return field


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", most: int = TRAINING_DOCUMENTS) -> LineField:
    """Fit the field on at most ``most`` rows, chosen by their text's hash; rows with a null are left out.

    Longer texts than the training limits are not learned from.  Without any
    row, the field is undecided: it gives every line the same chance.
    """
    sample = (labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("good")).dropna()
              .where((F.length("text") <= TRAINING_CHARS) & (F.size(F.split("text", "\n")) <= TRAINING_LINES))
              .orderBy(F.xxhash64("text")).limit(most).toArrow())
    if not sample.num_rows:
        width = line_features(pa.array(["a"]))[0].shape[1]
        return LineField(np.zeros(width), np.ones(width), np.zeros((2, 2)))
    features, _, starts = line_features(sample["text"].combine_chunks())
    return fit(features, starts, sample["good"].to_numpy())


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                    most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``docs`` of at most ``most`` rows of ``labels``, chosen by their id's hash, with the label; nulls are left out.

    The choice is made among the labels, so only the texts that are wanted leave the scan of ``docs``.
    """
    chosen = labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label")).dropna().orderBy(F.xxhash64("_id"), "_id").limit(most)
    joined = docs.drop(label_col).join(F.broadcast(chosen), docs[id_col] == F.col("_id"))
    return joined.drop("_id").withColumnRenamed("_label", label_col)


def score_documents(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row per row of ``docs``: the id and ``score``, from 0 (bad) to 1 (good); 0 for a text without words."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                features, size, starts = line_features(texts)
                good, _ = field.marginals(features, starts)
                total = np.diff(np.append(0, np.cumsum(size))[starts])
                value = np.diff(np.append(0, np.cumsum(size * good))[starts]) / np.maximum(total, 1)
                yield pa.RecordBatch.from_arrays([batch["id"].slice(first, len(texts)), pa.array(np.clip(value, 0, 1))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(score, f"id {kind}, score double")
    return scored.withColumnRenamed("id", id_col)


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs = read_table(spark, table_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labelled = labelled_sample(docs, read_table(spark, table_dir, "labels").where(~held_out))
    return score_documents(docs, train(labelled)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
