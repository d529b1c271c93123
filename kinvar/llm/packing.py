"""Pack tokenised documents into windows of near-equal length.

Each task fills windows from its own documents, so no token is shuffled.  A document
gives whole windows first; what is left of it is cut into pieces of at most a quarter
window.  Pieces are gathered until they fill some hundred windows and are then divided by
Karmarkar-Karp differencing: every piece starts as a partition that is empty but for one
window, and the two partitions with the largest imbalance are merged again and again,
the fullest windows of one onto the emptiest of the other.  If the fullest window of the
result exceeds the capacity, the pieces are divided over one window more.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kinvar.llm.common import text_of

WINDOW_TOKENS = 2048
PIECES_PER_WINDOW = 4
WINDOWS_PER_GROUP = 256
END_ID = 1

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"  # its added tokens have one id wherever a text contains them
# How this vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


@lru_cache(maxsize=1)
def _encoding(folder: str) -> tiktoken.Encoding:
    lines = (Path(folder) / VOCABULARY_FILE).read_bytes().split(b"\n")
    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}
    settings = json.loads((Path(folder) / TOKENIZER_FILE).read_text("utf-8"))
    added = {token["content"]: token["id"] for token in settings["added_tokens"]}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=1)
def _patient_encoder(folder: str) -> Tokenizer:
    """The same vocabulary in a library that is slower but takes any text."""
    return Tokenizer.from_file(str(Path(folder) / TOKENIZER_FILE))


def token_ids(text: str, folder: str) -> np.ndarray:
    """The text's ids and the end id, as little-endian unsigned 32-bit numbers."""
    try:
        ids = _encoding(folder).encode(text, allowed_special="all")
    except ValueError:  # its pattern matcher gives up on very long runs of white space
        ids = _patient_encoder(folder).encode(text, add_special_tokens=False).ids
    return np.array([*ids, END_ID], dtype="<u4")


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None, id_column: str = "doc_id",
                   text_column: str = "text", window: int = WINDOW_TOKENS) -> DataFrame:
    """Cut all documents into pieces and place each in a window of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that window.  A NULL or empty text is a document of the end id alone;
    repeated rows are packed each by itself; other columns are ignored.  ``tokenizer_dir``
    holds the vocabulary and defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packer.add(doc_id, token_ids(text.as_py(), folder))
                if packer.is_full():
                    yield packer.packed()
        packer.finish()
        yield packer.packed()

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), text_of(text_column).alias("text"))
    return rows.mapInArrow(pack, PIECES)


class Packer:
    """Gathers the pieces of one task and packs them group by group."""

    def __init__(self, window: int, first_sequence: int):
        self.window = window
        self.sequence = first_sequence
        self.pieces: list[tuple] = []  # (doc_id, start, ids, doc_tokens)
        self.waiting = 0
        self.rows: list[tuple] = []
        self.ready = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            self._place([(doc_id, start, ids[start:start + self.window], len(ids))])
        step = max(1, self.window // PIECES_PER_WINDOW)
        for start in range(whole, len(ids), step):
            piece = ids[start:start + step]
            self.pieces.append((doc_id, start, piece, len(ids)))
            self.waiting += len(piece)
            if self.waiting >= WINDOWS_PER_GROUP * self.window:
                self.finish()

    def finish(self) -> None:
        """Pack the pieces that wait."""
        for members in divide([len(piece[2]) for piece in self.pieces], self.window):
            self._place([self.pieces[i] for i in members])
        self.pieces, self.waiting = [], 0

    def is_full(self) -> bool:
        return self.ready >= WINDOWS_PER_GROUP * self.window

    def packed(self) -> pa.RecordBatch:
        """The rows placed since the last call."""
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
        columns = zip(*self.rows, strict=True) if self.rows else [()] * len(kinds)
        self.rows, self.ready = [], 0
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.sequence, offset))
            offset += len(ids)
        self.ready += offset
        self.sequence += 1


def divide(lengths: list[int], capacity: int) -> list[list[int]]:
    """Divide pieces over as few windows as differencing manages; returns each window's pieces."""
    count = -(-sum(lengths) // capacity)
    while count:
        sums, windows = _difference(lengths, count)
        if sums[-1] <= capacity:
            return [_members(window) for window in windows if window is not None]
        count += 1
    return []


def _difference(lengths: list[int], count: int) -> tuple[np.ndarray, list]:
    """Karmarkar-Karp over ``count`` windows: their sums, rising, and their pieces as nested pairs."""
    heap = []
    for i, length in enumerate(lengths):
        sums = np.zeros(count, np.int64)
        sums[-1] = length
        heap.append((-length, i, sums, [None] * (count - 1) + [i]))
    heapq.heapify(heap)
    made = len(lengths)
    while len(heap) > 1:
        _, _, sums, windows = heapq.heappop(heap)
        _, _, other_sums, other_windows = heapq.heappop(heap)
        merged = sums + other_sums[::-1]
        joined = [b if a is None else a if b is None else (a, b)
                  for a, b in zip(windows, reversed(other_windows), strict=True)]
        order = np.argsort(merged, kind="stable")
        merged = merged[order]
        heapq.heappush(heap, (int(merged[0] - merged[-1]), made, merged, [joined[i] for i in order.tolist()]))
        made += 1
    return heap[0][2], heap[0][3]


def _members(window) -> list[int]:
    """The pieces in a window's nested pairs, in their first order."""
    found, left = [], [window]
    while left:
        node = left.pop()
        if isinstance(node, tuple):
            left.extend(node)
        else:
            found.append(node)
    return sorted(found)
