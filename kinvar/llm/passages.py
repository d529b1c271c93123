"""Remove passages that repeat anywhere in the corpus, by a family of sparse suffix indexes.

A suffix index of every byte would be many times the corpus, so an index holds only the
suffixes that the text itself picks: of each 200-byte string, the one that begins with its
smallest 48-byte hash.  Equal strings pick the same suffix, so no repeat is missed.  The
strings of one document that pick the same suffix lie together and form a piece.

Each batch of documents becomes an index sorted by suffix.  Indexes of equal size are
merged, so a corpus of n batches is held in at most log n indexes, and a lookup
joins with these.  Pieces found twice are repeats as a whole.  Pieces whose suffix also begins
differently continued elsewhere are compared string by string: side by side in one task, or,
where a suffix goes on in very many ways, by counting the hashes of their strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinvar.llm.common import stored, text_of
from kinvar.llm.components import sorted_groups, whole_groups
from kinvar.llm.near_copies import mixed

REPEAT_BYTES = 200
GRAM_BYTES = 48
BATCHES = 2
MOST_WAYS = 5_000  # in which a suffix may go on for its pieces to be compared in one task
COMPARED_BYTES = 1 << 20  # of pieces whose strings are held at once, far more when hashed than as text
_GRAMS = REPEAT_BYTES - GRAM_BYTES + 1  # in each 200-byte string
_PLACE = (1 << 20) - 1
_SEGMENT = 1 << 19
_FACTOR = 0x9E3779B97F4A7C15


class RollingHash:
    """Hashes of any stretches of a text, from one pass of prefix sums."""

    def __init__(self) -> None:
        self.powers = self.inverse = np.ones(1, np.uint64)
        self.sums = np.zeros(1, np.uint64)

    def read(self, data: np.ndarray) -> RollingHash:
        if len(data) >= len(self.powers):
            size = 2 * len(data) + 1
            for name, factor in (("powers", _FACTOR), ("inverse", pow(_FACTOR, -1, 1 << 64))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=self.sums[1:])
        return self

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def strings(self, length: int) -> np.ndarray:
        """The hash of every string of this length."""
        size = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:size]) * self.inverse[:size])


def pieces(text: bytes, rolling: RollingHash) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each piece's picked suffix, content, first byte and end."""
    if len(text) < REPEAT_BYTES:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    grams = rolling.read(np.frombuffer(text, np.uint8)).strings(GRAM_BYTES)
    picked = []
    for start in range(0, len(grams) - _GRAMS + 1, _SEGMENT):
        part = grams[start:start + _SEGMENT + _GRAMS - 1]
        keys = (part & np.uint64(~_PLACE & (1 << 64) - 1)) | np.arange(len(part), dtype=np.uint64)
        picked.append((_sliding_least(keys, _GRAMS) & np.uint64(_PLACE)).astype(np.int64) + start)
    picks = np.concatenate(picked)
    starts = np.flatnonzero(np.diff(picks, prepend=-1))
    ends = np.append(starts[1:], len(picks)) + REPEAT_BYTES - 1
    return grams[picks[starts]], rolling.of(starts, ends) + ends.astype(np.uint64) - starts.astype(np.uint64), starts, ends


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, from running minima of blocks both ways."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    on = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], on[width - 1:width - 1 + count])


_PIECES = "doc_id long, suffix long, content long, start int, end int"


def _pieces_of(documents: DataFrame) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            found = [pieces(text.as_py().encode("utf-8", "replace"), rolling) for text in batch.column(1)]
            owners = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(f[0]) for f in found])
            suffix, content, start, end = (np.concatenate(c) for c in zip(*found, strict=True)) if found else [np.empty(0)] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(owners, pa.int64()), *(pa.array(c.astype(np.uint64).view(np.int64)) for c in (suffix, content)),
                 *(pa.array(c.astype(np.int32)) for c in (start, end))], names=["doc_id", "suffix", "content", "start", "end"])

    return documents.mapInArrow(work, _PIECES)


class IndexFamily:
    """Sorted suffix indexes of doubling size."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, documents: DataFrame) -> None:
        """Index a batch (``doc_id``, ``text``) and merge indexes of equal size."""
        size, index = 1, self._merged(_pieces_of(documents).select(
            "suffix", "content", F.lit(1).cast("long").alias("times"), F.col("doc_id").alias("owner")))
        while self.levels and self.levels[-1][0] == size:
            index = self._merged(index.union(self.levels.pop()[1]))
            size *= 2
        self.levels.append((size, stored(index.sortWithinPartitions("suffix"), "suffix-index")))

    @staticmethod
    def _merged(entries: DataFrame) -> DataFrame:
        return entries.groupBy("suffix", "content").agg(F.sum("times").alias("times"), F.min("owner").alias("owner"))

    def repeated(self) -> DataFrame:
        """The entries whose suffix occurs more than once in the family, with how many ways it goes on."""
        entries = self.levels[0][1]
        for _, level in self.levels[1:]:
            entries = entries.union(level)
        entries = self._merged(entries) if len(self.levels) > 1 else entries
        suffixes = entries.groupBy("suffix").agg(F.sum("times").alias("total"), F.count(F.lit(1)).alias("ways"))
        return entries.join(suffixes.where("total > 1"), "suffix").select("suffix", "content", "times", "owner", "ways")


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    """The columns of whole groups, about ``COMPARED_BYTES`` of text at a time."""
    for columns, groups in whole_groups(batches, 1):
        before = np.cumsum([0, *map(len, columns[-1])])[groups]
        edges = np.append(np.flatnonzero(np.diff(before[:-1] // COMPARED_BYTES, prepend=-1)), len(groups) - 1)
        for first, end in zip(edges, edges[1:]):
            yield [column[groups[first]:groups[end]] for column in columns]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Among pieces with the same suffix, the 200-byte strings that more than one of them holds."""
    rolling = RollingHash()
    for _, owners, starts, texts in _portions(batches):
        lengths = np.array([len(text) for text in texts])
        firsts = np.cumsum(lengths) - lengths
        strings = rolling.read(np.frombuffer(b"".join(texts), np.uint8)).strings(REPEAT_BYTES)
        place = np.arange(len(strings))
        piece = np.searchsorted(firsts, place, side="right") - 1
        place, piece = (x[place + REPEAT_BYTES <= (firsts + lengths)[piece]] for x in (place, piece))
        _, group, times = np.unique(strings[place], return_inverse=True, return_counts=True)
        place, piece = (x[times[group] > 1] for x in (place, piece))
        # Neighbouring strings of a piece make one span.
        first = np.flatnonzero(np.diff(place, prepend=-2) != 1) if len(place) else place
        first = np.union1d(first, np.flatnonzero(np.diff(piece, prepend=-1))) if len(place) else first
        last = np.append(first[1:], len(place)) - 1 if len(place) else first
        shift = np.array(starts)[piece[first]] - firsts[piece[first]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array(owners)[piece[first]], pa.int64()), pa.array((place[first] + shift).astype(np.int32)),
             pa.array((place[last] + shift + REPEAT_BYTES).astype(np.int32))], names=["doc_id", "start", "end"])


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   batches: int = BATCHES) -> DataFrame:
    """Cut every byte that a 200-byte string covers which also starts anywhere else.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (the spans cut, as
    structs of first byte and end) and ``kept`` (the other bytes).  Strings are judged on the
    input, never cross documents, and may overlap.  A NULL text is empty; texts of under 200
    bytes are kept.  Ids are expected to be unique; rows that repeat one share their spans.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), text_of(text_column).alias("text"))
    family = IndexFamily()
    for batch in range(batches):
        family.add(rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    found = _pieces_of(rows).join(family.repeated(), ["suffix", "content"]).select(
        "doc_id", "suffix", "start", "end", (F.col("times") > 1).alias("whole"),
        ((F.col("ways") > 1) & ((F.col("times") == 1) | (F.col("doc_id") == F.col("owner")))).alias("open"),
        (F.col("ways") > MOST_WAYS).alias("common"))
    found = stored(found, "repeated-pieces")
    spans = found.where("whole").select("doc_id", "start", "end").union(_open_spans(rows, found.where("open")))
    by_document = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return rows.join(by_document, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")


def _open_spans(rows: DataFrame, open_pieces: DataFrame) -> DataFrame:
    """What repeats of the pieces whose suffix goes on in several ways."""
    few = _texts_of(rows, open_pieces.where(~F.col("common")))
    return sorted_groups(few, "suffix").mapInArrow(_compared, "doc_id long, start int, end int").union(
        _counted(_texts_of(rows, open_pieces.where("common"))))


def _texts_of(rows: DataFrame, found: DataFrame) -> DataFrame:
    wanted = found.groupBy("doc_id").agg(F.collect_list(F.struct("suffix", "start", "end")).alias("pieces"))
    return rows.select("doc_id", F.col("text").cast("binary").alias("text")).join(wanted, "doc_id").select(
        "doc_id", "text", F.explode("pieces").alias("piece")).select(
        F.col("piece.suffix").alias("suffix"), "doc_id", F.col("piece.start").alias("start"),
        F.expr("substring(text, piece.start + 1, piece.end - piece.start)").alias("text"))


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and first byte of every 200-byte string of each piece."""
    rolling = RollingHash()
    for batch in batches:
        hashes = [rolling.read(np.frombuffer(text.as_py(), np.uint8)).strings(REPEAT_BYTES) for text in batch.column(3)]
        counts = [len(found) for found in hashes]
        suffix, doc_id, piece = (np.repeat(batch.column(i).to_numpy(zero_copy_only=False), counts) for i in range(3))
        start = piece + np.concatenate([np.arange(n) for n in counts]) if counts else piece
        string = np.concatenate(hashes).view(np.int64) if hashes else suffix
        yield pa.RecordBatch.from_arrays(
            [pa.array(suffix, pa.int64()), pa.array(string, pa.int64()), pa.array(doc_id, pa.int64()),
             pa.array(piece.astype(np.int32)), pa.array(start.astype(np.int32))],
            names=["suffix", "string", "doc_id", "piece", "start"])


def _counted(texts: DataFrame) -> DataFrame:
    """What ``_compared`` finds, without bringing the pieces of a suffix together."""
    strings = texts.mapInArrow(_strings, "suffix long, string long, doc_id long, piece int, start int")
    repeated = strings.groupBy("suffix", "string").count().where("count > 1").drop("count")
    runs = strings.join(repeated, ["suffix", "string"]).groupBy("doc_id", "piece").agg(
        F.sort_array(F.collect_set("start")).alias("starts"))
    # Neighbouring strings of a piece make one span.
    return runs.selectExpr("doc_id", f"""inline(arrays_zip(
        filter(starts, s -> NOT array_contains(starts, s - 1)),
        transform(filter(starts, s -> NOT array_contains(starts, s + 1)), s -> s + {REPEAT_BYTES}))) AS (start, end)""")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
            data = text.as_py().encode("utf-8", "replace")
            runs: list[list[int]] = []
            for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], end)
                else:
                    runs.append([start, end])
            edges = [0, *(edge for run in runs for edge in run), len(data)]
            sizes.append(len(data))
            removed.append([{"start": start, "end": end} for start, end in runs])
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()),
             pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
             pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])
