"""Packing tokenized documents into training sequences of fixed length.

Each task keeps a fixed number of open windows, whatever the size of its
input.  A piece goes to the open window that it fills best; if none has room,
the fullest is filled up, emitted and replaced.  The windows still open at the
end of all tasks are merged in a second, much smaller pass.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.llm.text import stored
from postwave.sources.tables import read_table

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 64
# A window with at most this much room left is emitted as it is rather than filled up by cutting a document.
TOLERATED_GAP = 8
END_OF_TEXT = 1
# Windows left open that one task merges; each is two numbers.
MERGED_PER_TASK = 1_000_000
# How texts are split before merging bytes, as the vocabulary was made for.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# Strings that are one token wherever they occur in a text.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# Longer runs of white space inside a text would exhaust the pattern matcher's stack.
LONG_GAP = 100_000
LONG_GAPS = re.compile(rf"[^\S\x1c-\x1f]{{{LONG_GAP},}}")


class Tokenizer:
    """Byte-level BPE from a file of ``base64 rank`` lines; sent to the tasks with its content."""

    def __init__(self, path: str, special_tokens: dict[str, int] | None = None):
        with open(path, "rb") as file:
            self.content = file.read()
        self.special_tokens = special_tokens or {}
        self.encoding = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"encoding": None}

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``; none are added at its ends."""
        if self.encoding is None:
            import tiktoken

            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.content.splitlines())}
            self.encoding = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.special_tokens)
        parts = self._parts(text) if len(text) > LONG_GAP else [text]
        return np.array([i for part in parts for i in self.encoding.encode(part, allowed_special="all")], dtype="<u4")

    def _parts(self, text: str) -> list[str]:
        """``text`` cut before the last character of every long gap, where the pattern splits it anyway."""
        ends = [gap.end() for gap in LONG_GAPS.finditer(text)]
        cuts = [end - 1 for end in ends if end < len(text) and not text.startswith(tuple(self.special_tokens), end)]
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]


class Windows:
    """A bounded number of open windows, each a running number and a fill."""

    def __init__(self, size: int, most: int, first: int):
        self.size, self.most, self.next = size, most, first
        self.open: list[tuple[int, int]] = []  # (room, number), sorted

    def place(self, length: int) -> Iterator[tuple[int, int, int]]:
        """Yield (window, offset, length) for each piece that ``length`` tokens are cut into."""
        while length:
            if length >= self.size:
                yield self.next, 0, self.size
                self.next += 1
                length -= self.size
                continue
            best = bisect_left(self.open, (length, -1))
            if best < len(self.open):
                room, number = self.open.pop(best)
            elif len(self.open) < self.most:
                room, number = self.size, self.next
                self.next += 1
            else:
                room, number = self.open.pop(0)
                if room <= TOLERATED_GAP:
                    continue
            part = min(room, length)
            yield number, self.size - room, part
            length -= part
            if room > part:
                insort(self.open, (room - part, number))


def _merge_open(windows: DataFrame, size: int) -> DataFrame:
    """Where the content of each window left open goes: ``sequence``, ``into``, ``base``."""
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = pd.concat([pd.DataFrame({"sequence": [], "length": []}, dtype="int64"), *batches])
        left = left.sort_values(["length", "sequence"], ascending=[False, True])
        rooms: list[tuple[int, int]] = []
        rows = []
        for number, length in zip(left["sequence"].tolist(), left["length"].tolist(), strict=True):
            best = bisect_left(rooms, (length, -1))
            room, into = rooms.pop(best) if best < len(rooms) else (size, number)
            rows.append((number, into, size - room))
            if room > length:
                insort(rooms, (room - length, into))
        yield pd.DataFrame(rows, columns=["sequence", "into", "base"])

    tasks = max(1, -(-windows.count() // MERGED_PER_TASK))
    return windows.select("sequence", "length").repartition(tasks, "sequence").mapInPandas(
        merge, "sequence long, into long, base long")


def pack_documents(docs: DataFrame, tokenizer: Tokenizer, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SEQUENCE_TOKENS, open_windows: int = OPEN_WINDOWS, with_ids: bool = True) -> DataFrame:
    """Cut every document's tokens into pieces and give each a place in a sequence.

    A document is the ids of its text (null: empty) and an end-of-text id.
    Returns a row per piece: the id, ``start`` (ids of the document before the
    piece), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (in the sequence) and, if asked for, the piece's ``ids``.  Pieces
    follow each other in a sequence without gaps.  Repeated rows are packed
    each; other columns are ignored.
    """
    columns = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence", "offset", "open", *["ids"] * with_ids]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows = Windows(size, open_windows, TaskContext.get().partitionId() << 36)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"], strict=True):
                ids = np.append(tokenizer.encode(text or ""), np.uint32(END_OF_TEXT)).astype("<u4")
                start = 0
                for number, offset, length in windows.place(len(ids)):
                    piece = ids[start:start + length]
                    rows.append((key, start, length, crc32(piece.tobytes()), len(ids), number, offset, False,
                                 *[piece.astype("int32")] * with_ids))
                    start += length
                if len(rows) >= 2000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)
        yield pd.DataFrame([(None, 0, size - room, 0, 0, number, 0, True, *[None] * with_ids) for room, number in windows.open],
                           columns=columns)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence long, offset long, open boolean"
              + ", ids array<int>" * with_ids)
    placed = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(pack, schema), "packed")
    merged = _merge_open(placed.where("open"), size).withColumnRenamed("sequence", "_from")
    return placed.where("not open").join(merged, F.col("sequence") == F.col("_from"), "left").select(
        F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
        F.coalesce("into", "sequence").alias("sequence_id"), (F.col("offset") + F.coalesce("base", F.lit(0))).alias("offset"),
        *["ids"] * with_ids)


def default_tokenizer() -> Tokenizer:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), SPECIAL_TOKENS)


def packed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; where each piece lies."""
    return pack_documents(read_table(spark, table_dir, "documents"), default_tokenizer(), with_ids=False)
