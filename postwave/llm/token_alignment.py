"""Aligning the tokens of two tokenizers over the same texts.

Both cut the bytes of a text.  Where both cut, a group of tokens of one stands
for a group of the other's; inside, tokens whose bytes overlap are linked.  The
number of documents that link a pair of ids tells which id of the second
vocabulary is the usual counterpart of an id of the first.

Neither tokenizer joins a word with the space after it, so a text's alignment is
that of its words in a row, and a worker aligns a word that occurs again only
once.  Texts are read once.  The counts of the most frequent pairs, whose number
is bounded, go to every task; rare ones are joined to the documents with them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.llm.text import stored
from postwave.sources.tables import read_table

# Pairs of ids whose counts are sent to every task; 16 bytes each.
FREQUENT_PAIRS = 2_000_000
# Links that a task gathers before it counts their pairs.
GATHERED_LINKS = 2_000_000
# Characters of different words that a worker process remembers, and of texts whose words it looks up at once.
REMEMBERED_CHARACTERS = 3_000_000
CHUNK_CHARACTERS = 1_000_000
# New words that are aligned as one text; the tokenizers' own results take some hundred bytes a token.
LEARNED_WORDS = 10_000
# Spaces between words; the last one of a text isn't followed by a word.
WORD_END = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
# How a cut is marked: by the first tokenizer, by the second, or by both.
FIRST, SECOND, BOTH = 1, 2, 3


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """A tokenizer that is sent to the tasks as its file's content and opened there once."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.content = file.read()
        self.tokens: list[bytes] = []

    def __getstate__(self) -> dict:
        return {"content": self.content, "tokens": []}

    def __eq__(self, other: object) -> bool:
        return type(self) is type(other) and self.content == other.content

    def __hash__(self) -> int:
        return hash(self.content)

    def __len__(self) -> int:
        self.open()
        return len(self.tokens)

    def open(self) -> None:
        """Read the content and list every id's bytes."""
        if not self.tokens:
            self.tokens = self.load()
            self.sizes = np.array([len(t) for t in self.tokens])

    def spells(self, ids: np.ndarray, data: bytes) -> bool:
        """Whether the tokens' bytes, joined, are ``data``."""
        tokens = self.tokens
        return b"".join([tokens[i] for i in ids.tolist()]) == data


class ByteLevelVocabulary(Vocabulary):
    """Byte-level BPE of the ``tokenizers`` library; special tokens in a text are ordinary text."""

    def load(self) -> list[bytes]:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(self.content.decode())
        self.tokenizer.encode_special_tokens = True
        byte = _byte_characters()
        ids = self.tokenizer.get_vocab(with_added_tokens=True)
        tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            tokens[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        return tokens

    def cut(self, spaced: str, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``spaced`` and the byte where each ends.

        The tokenizer tells the character where a token ends.  A token that
        ends inside a character shares it with the next one; there, the bytes
        that the ids stand for are counted.
        """
        encoded = self.tokenizer.encode(spaced, add_special_tokens=False)
        ids, spans = np.array(encoded.ids, "int64"), encoded.offsets
        ends = np.fromiter((end for _, end in spans), "int64", len(spans))
        if len(data) == len(spaced):
            return ids, ends
        begins = np.fromiter((begin for begin, _ in spans), "int64", len(spans))
        first_bytes = np.append(np.flatnonzero((np.frombuffer(data, "uint8") & 0xC0) != 0x80), len(data))
        inside = np.append(begins[1:] < ends[:-1], False)
        return ids, np.where(inside, np.cumsum(self.sizes[ids]), first_bytes[ends])


class PieceVocabulary(Vocabulary):
    """A SentencePiece model, which puts a space before a text itself and falls back to bytes."""

    def load(self) -> list[bytes]:
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=self.content)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.vocab_size())]
        return [bytes([int(piece[3:-1], 16)]) if self.processor.is_byte(i) else piece.replace("▁", " ").encode()
                for i, piece in enumerate(pieces)]

    def joins_words(self) -> bool:
        """Whether some piece goes on beyond the space after a word."""
        return any("▁" in self.processor.id_to_piece(i).lstrip("▁") for i in range(len(self.tokens)))

    def cut(self, spaced: str, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``spaced`` and the byte where each ends.

        The model tells the byte where a piece ends, but not within a character
        that it spells in bytes; there, the bytes are counted.
        """
        pieces = self.processor.encode(spaced[1:], return_type="proto").pieces
        ids = np.array([piece.id for piece in pieces], "int64")
        ends = np.array([piece.end + 1 for piece in pieces], "int64")
        sizes = self.sizes[ids]
        return ids, np.where(sizes == 1, np.cumsum(sizes), ends)


def align(text: str, first: Vocabulary, second: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ids of both tokenizers, the bytes of a space and ``text`` where either cuts, and which of them do.

    All are empty for a text that a tokenizer doesn't keep byte for byte.
    """
    spaced = " " + text
    data = spaced.encode()
    (a, a_ends), (b, b_ends) = first.cut(spaced, data), second.cut(spaced, data)
    if not (first.spells(a, data) and second.spells(b, data)):
        return np.zeros(0, "int64"), np.zeros(0, "int64"), np.zeros(0, "int64"), np.zeros(0, "uint8")
    cuts = np.zeros(len(data) + 1, "uint8")
    cuts[a_ends] = FIRST
    cuts[b_ends] += SECOND
    places = np.flatnonzero(cuts)
    return a, b, places, cuts[places]


class Aligner:
    """Aligns texts word by word and remembers a bounded number of words.

    What it knows of the words lies in three arrays, the ids of both tokenizers
    and the cuts, one word after the other: objects for each word would take
    many times the memory.
    """

    def __init__(self, first: Vocabulary, second: PieceVocabulary):
        self.first, self.second = first, second
        self.kinds = [*(np.min_scalar_type(len(v) - 1) for v in (first, second)), np.dtype("uint8")]
        self.by_word = not second.joins_words()
        self._forget()

    def _forget(self) -> None:
        self.words: dict[str, int] = {}
        self.size = 0
        self.columns = [np.zeros(0, kind) for kind in self.kinds]
        self.ends = [np.zeros(1, "int64") for _ in self.kinds]

    def _aligned(self, words: list[str]) -> Iterator[tuple[list[np.ndarray], list[np.ndarray]]]:
        """The columns of ``words`` and where each word ends in them.

        They are aligned as one text, or in halves if that has a word that a tokenizer changes.
        """
        a, b, places, cuts = align(" ".join(words), self.first, self.second)
        if len(cuts):
            ends = np.searchsorted(places, np.cumsum([len(word.encode()) + 1 for word in words]), "right")
            yield ([values.astype(kind) for values, kind in zip((a, b, cuts), self.kinds, strict=True)],
                   [np.cumsum(cuts & FIRST, dtype="int64")[ends - 1], np.cumsum(cuts >> 1, dtype="int64")[ends - 1], ends])
        elif len(words) == 1:
            yield [np.zeros(0, kind) for kind in self.kinds], [np.zeros(1, "int64")] * 3
        else:
            yield from self._aligned(words[:len(words) // 2])
            yield from self._aligned(words[len(words) // 2:])

    def _learn(self, portions: Iterable[list[str]]) -> None:
        """Align new words, each portion of them as one text."""
        columns, ends = [[column] for column in self.columns], [[end] for end in self.ends]
        upto = [len(column) for column in self.columns]
        for words in portions:
            self.words.update(zip(words, range(len(self.words), len(self.words) + len(words)), strict=True))
            for found in self._aligned(words):
                for i, (values, stops) in enumerate(zip(*found, strict=True)):
                    columns[i].append(values)
                    ends[i].append(stops + upto[i])
                    upto[i] += len(values)
        self.columns, self.ends = [np.concatenate(c) for c in columns], [np.concatenate(e) for e in ends]

    def align(self, texts: list[str | None]) -> Iterator[tuple[bytes, bytes, bytes]]:
        """For each text the ids of both tokenizers and the cuts, as the bytes of arrays; empty without tokens."""
        split = [(WORD_END.split(text) if self.by_word else [text]) if text else [] for text in texts]
        if self.size > REMEMBERED_CHARACTERS:
            self._forget()
        new = set().union(*split).difference(self.words)
        self.size += sum(map(len, new))
        # A space at the end of a text would go to the next word.
        alone = [word for word in new if word.endswith(" ") or not self.by_word]
        together = list(new.difference(alone))
        if new:
            self._learn(chain((together[i:i + LEARNED_WORDS] for i in range(0, len(together), LEARNED_WORDS)), ([word] for word in alone)))
        words = np.cumsum([0, *map(len, split)])
        numbers = np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), "int64", words[-1])
        del split, new, together
        joined = []
        for column, ends in zip(self.columns, self.ends, strict=True):
            sizes = ends[numbers + 1] - ends[numbers]
            upto = np.append(0, np.cumsum(sizes))
            joined.append((column[np.arange(upto[-1]) + np.repeat(ends[numbers] - upto[:-1], sizes)], upto[words].tolist()))
        changed = np.append(0, np.cumsum(sizes == 0))[words]
        for i, whole in enumerate((np.diff(changed) == 0).tolist()):
            yield tuple(values[upto[i]:upto[i + 1]].tobytes() if whole else b"" for values, upto in joined)


@lru_cache(maxsize=1)
def shared_aligner(first: Vocabulary, second: PieceVocabulary) -> Aligner:
    """One for all tasks that a worker process runs, so that later ones know the words of earlier ones."""
    return Aligner(first, second)


def decoded(a: bytes, b: bytes, cuts: bytes, kinds: list[np.dtype]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The arrays behind what :meth:`Aligner.align` gives for a text."""
    return np.frombuffer(a, kinds[0]).astype("int64"), np.frombuffer(b, kinds[1]).astype("int64"), np.frombuffer(cuts, "uint8")


def _links(a: np.ndarray, b: np.ndarray, cuts: np.ndarray, width: int) -> np.ndarray:
    """A number for the pair of ids of every link: between two cuts lies one token of each tokenizer."""
    at_a = np.cumsum(cuts & FIRST, dtype="int64") - (cuts & FIRST)
    at_b = np.cumsum(cuts >> 1, dtype="int64") - (cuts >> 1)
    return a[at_a] * width + b[at_b]


class Notation:
    """Groups written as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, first: int, second: int):
        self.shift = 2 * first
        self.parts = np.array([f"{i}{mark}" for n, marks in ((first, ",|"), (second, ",;")) for mark in marks for i in range(n)], object)
        self.first, self.second = first, second

    def write(self, a: np.ndarray, b: np.ndarray, cuts: np.ndarray) -> str:
        if not len(cuts):
            return ""
        # A token's place among all: those of its own kind before it and the other kind's of earlier (or the same) groups.
        closes = cuts == BOTH
        a_upto, b_upto = np.cumsum(cuts & FIRST, dtype="int64")[closes], np.cumsum(cuts >> 1, dtype="int64")[closes]
        a_sizes, b_sizes = np.diff(a_upto, prepend=0), np.diff(b_upto, prepend=0)
        parts = np.empty(len(a) + len(b), "int64")
        parts[np.arange(len(a)) + np.repeat(b_upto - b_sizes, a_sizes)] = a
        parts[np.arange(len(b)) + np.repeat(a_upto, b_sizes)] = b + self.shift
        parts[a_upto + b_upto - b_sizes - 1] += self.first
        parts[a_upto + b_upto - 1] += self.second
        return "".join(self.parts[parts].tolist())[:-1]


def _tokenized(docs: DataFrame, first: ByteLevelVocabulary, second: PieceVocabulary, id_col: str, text_col: str) -> DataFrame:
    """A row per document with its ids and cuts, and rows with the number of documents that hold a ``pair``."""
    width = len(second)
    kinds = [np.min_scalar_type(len(v) - 1) for v in (first, second)]
    pair_kind = np.min_scalar_type(len(first) * width)
    kind = docs.schema[id_col].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(first, second)
        row = TaskContext.get().partitionId() << 36
        gathered: list[np.ndarray] = []
        links = 0

        def counted() -> pa.RecordBatch:
            pairs, documents = np.unique(np.concatenate(gathered), return_counts=True)
            empty = [pa.nulls(len(pairs), t) for t in (pa.int64(), id_type, pa.binary(), pa.binary(), pa.binary())]
            return pa.RecordBatch.from_arrays([*empty, pa.array(pairs.astype("int64")), pa.array(documents)], names)

        names = ["row", "id", "a", "b", "cuts", "pair", "documents"]
        id_type = pa.null()
        for batch in batches:
            id_type = batch.schema.field("id").type
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype("int64"))
            start = 0
            while start < len(batch):
                # A longer text is taken alone.
                end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + CHUNK_CHARACTERS, "right")))
                found = list(aligner.align(batch["text"].slice(start, end - start).to_pylist()))
                columns = [pa.array(c, pa.binary()) for c in zip(*found, strict=True)]
                nothing = pa.nulls(len(found), pa.int64())
                rows = pa.array(np.arange(row, row + len(found)))
                yield pa.RecordBatch.from_arrays([rows, batch["id"].slice(start, len(found)), *columns, nothing, nothing], names)
                row, start = row + len(found), end
                for text in found:
                    gathered.append(np.unique(_links(*decoded(*text, kinds), width)).astype(pair_kind))
                    links += len(gathered[-1])
                    if links >= GATHERED_LINKS:
                        yield counted()
                        gathered, links = [], 0
        if links:
            yield counted()

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        tokenize, f"row long, id {kind}, a binary, b binary, cuts binary, pair long, documents long")


def _frequent(pairs: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Split ``pairs`` at the power of two of their documents from which on there are at most ``most``."""
    power = F.floor(F.log2("documents")).cast("int")
    sizes = pairs.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect()
    total, least = 0, 64
    for size in sizes:
        total += size["count"]
        if total > most:
            break
        least = size["power"]
    return pairs.where(power >= least), pairs.where(power < least)


def align_tokens(docs: DataFrame, first: ByteLevelVocabulary, second: PieceVocabulary, id_col: str = "doc_id", text_col: str = "text",
                 frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers correspond in every text.

    Returns a row per row of ``docs``: the id, the number of tokens ``n_a`` and
    ``n_b``, ``groups`` between common cuts, written as ``a1,a2|b1;a3|b2,b3``
    with the ids in order, their number ``n_groups``, and ``n_links``, the pairs
    of tokens whose bytes overlap.  A pair of ids counts the documents of the
    whole table that link it: ``count_sum`` adds up the links' counts and
    ``n_best`` is how many links have the highest count of their first id.
    Null and empty texts, and those that a tokenizer changes, have no tokens:
    zeros and an empty string.  Repeated rows count each.
    """
    width = len(second)
    kinds = [np.min_scalar_type(len(v) - 1) for v in (first, second)]
    tokenized = stored(_tokenized(docs, first, second, id_col, text_col), "tokenized")
    pairs = stored(tokenized.where("pair is not null").groupBy("pair").agg(F.sum("documents").alias("documents")), "pairs")
    a_id = F.floor(F.col("pair") / width)
    # A row per id of the first vocabulary at most.
    highest = pairs.groupBy(a_id.alias("a_id")).agg(F.max("documents").alias("documents")).toArrow()
    best = np.zeros(len(first), "int64")
    best[highest["a_id"].to_numpy()] = highest["documents"].to_numpy()
    frequent, rare = _frequent(pairs, frequent_pairs)
    known = frequent.toArrow().sort_by("pair")
    known_pairs, known_counts = np.append(known["pair"].to_numpy(), -1), np.append(known["documents"].to_numpy(), 0)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Of each document: row, id, tokens, cuts, distinct pairs, how often each is linked and its count if known."""
        for batch in batches:
            for i in range(len(batch)):
                a, b, cuts = decoded(*(batch[c][i].as_py() for c in ("a", "b", "cuts")), kinds)
                found, times = np.unique(_links(a, b, cuts, width), return_counts=True)
                at = np.searchsorted(known_pairs[:-1], found)
                yield batch["row"][i], batch["id"][i], a, b, cuts, found, times, np.where(known_pairs[at] == found, known_counts[at], 0)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared_aligner.cache_clear()  # the words have done their work
        pa.default_memory_pool().release_unused()
        notation = Notation(len(best), width)
        rows, size = [], 0
        for row, key, a, b, cuts, found, times, counts in read(batches):
            groups = notation.write(a, b, cuts)
            usual = (counts > 0) & (counts == best[found // width])
            rows.append((row.as_py(), key.as_py(), len(a), len(b), int((cuts == BOTH).sum()), len(cuts),
                         int(times[usual].sum()), int((times * counts).sum()), groups))
            size += len(groups)
            if size > 4_000_000 or len(rows) >= 10_000:
                yield described(rows, key.type)
                rows, size = [], 0
        if rows:
            yield described(rows, key.type)

    def described(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        types = [pa.int64(), id_type, *[pa.int64()] * 6, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def unknown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row in range(0, len(batch), 1000):
                parts = [(np.full(len(found), row.as_py()), found, times, counts) for row, _, _, _, _, found, times, counts
                         in read([batch.slice(first_row, 1000)])]
                rows, found, times, counts = (np.concatenate(c) for c in zip(*parts, strict=True))
                left = counts == 0
                yield pa.RecordBatch.from_arrays([pa.array(c[left]) for c in (rows, found, times)], ["row", "pair", "times"])

    names = ["row", "id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    kind = docs.schema[id_col].dataType.simpleString()
    rows = tokenized.where("row is not null").select("row", "id", "a", "b", "cuts")
    result = rows.mapInArrow(describe, f"row long, id {kind}, n_a long, n_b long, n_groups long, n_links long, "
                                       "n_best long, count_sum long, groups string")
    if not rare.isEmpty():
        top = pairs.groupBy(a_id.alias("a_id")).agg(F.max("documents").alias("top"))
        ranked = rare.withColumn("a_id", a_id).join(top, "a_id").select("pair", "documents", (F.col("documents") == F.col("top")).alias("usual"))
        added = rows.mapInArrow(unknown, "row long, pair long, times long").join(ranked, "pair").groupBy("row").agg(
            F.sum(F.when(F.col("usual"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("documents")).alias("more"))
        result = result.join(added, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0))})
    return result.select(F.col("id").alias(id_col), *names[2:])


def aligned_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary in the folder that TOKENIZER_DIR names cut every document."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, table_dir, "documents"), ByteLevelVocabulary(os.path.join(folder, "byte_bpe_50k.json")),
                           PieceVocabulary(os.path.join(folder, "piece_bpe_32k.model")))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups"), 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
