"""Near duplicates by a chosen-path similarity join on word shingles.

Documents are sets of five-word shingles.  A sketch of 64 minimum hashes turns each set
into 64 tokens, of which two sets share as large a part as their Jaccard similarity.  A run
puts documents that agree on one randomly chosen token into a bucket and splits buckets
that are large and mixed by further tokens, chosen by the path so far.  Small buckets are
compared pair by pair on the sketches.  Runs repeat until a pair at the wanted similarity is
missed with less than the allowed probability.

What the runs connect is then compared exactly, shingle by shingle.  Documents with equal
sets stand in for each other throughout, and groups too large for one task are compared
tile by tile, so no pair of documents is ever a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinvar.llm.common import stored, text_of
from kinvar.llm.components import connected_components, sorted_groups, whole_groups

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
TOKENS = 64
SLACK = 0.2  # four standard deviations of a 64-token estimate at 0.8
ALIKE_TOKENS = math.ceil((SIMILARITY - SLACK) * TOKENS)
DEPTH = 6
BRANCHES = 2
BUCKET_DOCUMENTS = 512
TILE_DOCUMENTS = 512
TILE_SHINGLES = 4_000_000

_FACTOR = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """How many runs find a pair of this similarity with probability ``recall`` at full depth."""
    together = 1.0  # the chance that two documents in one bucket share a bucket at the last depth
    for _ in range(DEPTH - 1):
        together = 1 - (1 - similarity * together) ** BRANCHES
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity * together))


class Shingler:
    """Hashes of all runs of five words, from prefix sums over the text's bytes."""

    def __init__(self) -> None:
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        size = max(size, 2 * len(self.powers))
        for name, factor in (("powers", _FACTOR), ("inverse", pow(_FACTOR, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def shingles(self, text: str) -> np.ndarray:
        """The distinct shingles of a text, sorted.  Up to five words make one, no word none."""
        words = text.encode("utf-8", "replace").split()
        if not words:
            return np.empty(0, np.uint64)
        joined = np.frombuffer(b" ".join(words), np.uint8)
        if len(joined) >= len(self.powers):
            self._grow(len(joined) + 1)
        sums = np.zeros(len(joined) + 1, np.uint64)
        np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * self.powers[:len(joined)], out=sums[1:])
        gaps = np.flatnonzero(joined == 32)
        starts = np.concatenate([[0], gaps + 1])
        ends = np.concatenate([gaps, [len(joined)]])
        if len(words) > SHINGLE_WORDS:
            starts, ends = starts[:-SHINGLE_WORDS + 1], ends[SHINGLE_WORDS - 1:]
        else:
            starts, ends = starts[:1], ends[-1:]
        return np.unique(mixed((sums[ends] - sums[starts]) * self.inverse[starts]))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that all their bits depend on all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


_TOKEN_FACTORS = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The 64 minimum hashes of a set, 32 bits each."""
    least = np.full(TOKENS, _MASK, np.uint64)
    for start in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[start:start + 4096, None] * _TOKEN_FACTORS).min(axis=0))
    return (least >> np.uint64(32)).astype("<u4")


def _sketched(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``mark`` (a hash of the shingle set, NULL if it is empty), ``size``, ``sketch``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            marks, sizes, sketches = [], [], []
            for text in batch.column(1):
                found = shingler.shingles(text.as_py())
                sizes.append(len(found))
                marks.append(int(mixed(found + np.uint64(1)).sum().astype(np.int64)) if len(found) else None)
                sketches.append(sketch(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marks, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())],
                names=["doc_id", "mark", "size", "sketch"])

    return documents.mapInArrow(work, "doc_id long, mark long, size long, sketch binary")


def _token(path: str, branch: int) -> str:
    """SQL for the sketch token that a path chooses next."""
    return f"substring(sketch, 4 * pmod(xxhash64({path}, {branch}), {TOKENS}) + 1, 4)"


# SQL: whether a document's sketch resembles that of its bucket's first document.
_ALIKE = (f"size(filter(sequence(0, {TOKENS - 1}), i -> substring(sketch, 4 * i + 1, 4) = substring(first, 4 * i + 1, 4)))"
          f" >= {ALIKE_TOKENS}")


def _buckets(sets: DataFrame, runs: int) -> tuple[DataFrame, DataFrame]:
    """``path, id``: buckets to compare pair by pair; and ``id, other``: links within larger ones.

    In a large bucket everything is compared with its first document.  What resembles that one links
    to it and needs no comparison among itself.  If few others are left, each part of the bucket is
    compared with all of them; if many are, the bucket is split by further tokens.  What is still
    large and mixed after the last split is linked whole, for the exact comparison to tell apart.
    """
    tokens = sets.select("id", F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("run"), "sketch")
    # The runs start from different tokens.
    nodes = tokens.select("id", F.expr(f"xxhash64(run, substring(sketch, 4 * pmod(run * 13, {TOKENS}) + 1, 4))").alias("path"))
    buckets, links = [], []
    for depth in range(1, DEPTH + 1):
        counts = nodes.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("hub")).where("n > 1")
        counted = stored(nodes.join(counts, "path").select("path", "id", "n", "hub"), "join-paths")
        small = F.col("n") <= BUCKET_DOCUMENTS
        buckets.append(counted.where(small).select("path", "id"))
        large = counted.where(~small)
        if large.isEmpty():
            break
        hubs = large.where("id = hub").join(sets, "id").groupBy("path").agg(F.min("sketch").alias("first"))
        placed = stored(large.join(sets, "id").join(hubs, "path").withColumn("alike", F.expr(_ALIKE)).drop("first"), "large-paths")
        others = placed.groupBy("path").agg(F.count_if(~F.col("alike")).alias("others"))
        judged = placed.join(others, "path")
        few = F.col("others") <= BUCKET_DOCUMENTS
        last = depth == DEPTH
        links.append(judged.where((few & F.col("alike")) | (~few & F.lit(last))).select("id", F.col("hub").alias("other")))
        parts = F.ceil(F.col("n") / BUCKET_DOCUMENTS).cast("int")
        own = F.array(F.pmod(F.xxhash64("id"), parts).cast("int"))
        part = F.explode(F.when(F.col("alike"), own).otherwise(F.sequence(F.lit(0), parts - 1)))
        buckets.append(judged.where(few & (F.col("others") > 0)).select("path", "id", part.alias("part")).select(
            F.xxhash64("path", "part").alias("path"), "id"))
        chosen = [F.expr(f"xxhash64(path, {branch}, {_token('path', branch)})") for branch in range(1, BRANCHES + 1)]
        nodes = judged.where(~few).select("id", F.explode(F.array(*chosen)).alias("path"))
    no_links = sets.select("id", F.col("id").alias("other")).limit(0)
    return reduce(DataFrame.union, buckets), reduce(DataFrame.union, links, no_links)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sketches in each bucket and connect what resembles each other, by one link a document."""
    for (_, ids, sketches), starts in whole_groups(batches, 1):
        values = np.frombuffer(b"".join(sketches), "<u4").reshape(-1, TOKENS)
        found = set()
        for start, end in zip(starts, starts[1:], strict=False):
            bucket = values[start:end]
            near = np.array([(bucket == one).sum(axis=1) >= ALIKE_TOKENS for one in bucket])
            found.update((ids[start + i], ids[start + first]) for i, first in enumerate(_labels(near).tolist()) if i != first)
        columns = zip(*found, strict=True) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["id", "other"])


def _tiles(members: DataFrame) -> DataFrame:
    """The tiles in which each member meets all others of its component."""
    blocks = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / TILE_DOCUMENTS), F.ceil(F.sum("size") / TILE_SHINGLES)).cast("int").alias("blocks"))
    placed = members.join(blocks, "component").withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) AS int)"))
    return placed.withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "component", F.least("block", "with").alias("row"), F.greatest("block", "with").alias("column"),
        "id", "copies", "block", "text")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact similarities within each tile: each document's links and the first one it is linked to."""
    shingler = Shingler()
    for (_, tile_rows, tile_columns, ids, copies, blocks, texts), starts in whole_groups(batches, 3, 2_000):
        found = []
        for start, end in zip(starts, starts[1:], strict=False):
            near = _similar([shingler.shingles(text) for text in texts[start:end]])
            if tile_rows[start] != tile_columns[start]:
                block = np.array(blocks[start:end])
                near &= block[:, None] != block[None]
            # Rows that repeat an id count once, by the copies of their class.
            first_of = {doc_id: i for i, doc_id in reversed(list(enumerate(ids[start:end])))}
            if len(first_of) < end - start:
                again = [i for i, doc_id in enumerate(ids[start:end]) if first_of[doc_id] != i]
                near[again], near[:, again] = False, False
            links = near @ np.array(copies[start:end])
            label = _labels(near)
            found += [(ids[start + i], int(links[i]), ids[start + int(label[i])]) for i in np.flatnonzero(links)]
        columns = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["id", "links", "other"])


def _labels(near: np.ndarray) -> np.ndarray:
    """The first member of each one's component in a small graph."""
    label = np.arange(len(near))
    while True:
        lower = np.minimum(label, np.where(near, label[None], len(near)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which sets have a Jaccard similarity of at least the wanted one; none with itself."""
    sizes = np.array([len(found) for found in sets])
    if len(sets) == 1:
        return np.zeros((1, 1), bool)
    if len(sets) == 2:
        shared = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))]] * 2)
        shared[1] = shared[1][::-1]
    else:
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = times[place] > 1
        _, place = np.unique(place[common], return_inverse=True)
        owner, width = owner[common], int(place.max()) + 1 if common.any() else 0
        shared = np.zeros((len(sets), len(sets)))
        for start in range(0, width, 4096):
            part = (place >= start) & (place < start + 4096)
            present = np.zeros((len(sets), 4096), np.float32)
            present[owner[part], place[part] - start] = 1
            shared += present @ present.T
    near = shared >= SIMILARITY * (sizes[:, None] + sizes[None] - shared) - 1e-9
    np.fill_diagonal(near, False)
    return near


def near_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                recall: float = RECALL) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of 0.8 or more.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id among the documents
    it is linked to, directly or through others) and ``n_links`` (documents similar to it).
    Words are compared as written.  A text of up to five words is one shingle; a NULL text or
    one without words has no links.  Repeated rows are linked to each other; other columns are
    ignored.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), text_of(text_column).alias("text"))
    sketched = stored(_sketched(rows), "sketches")
    classes = stored(
        sketched.where("mark IS NOT NULL").groupBy("mark", "size")
        .agg(F.min(F.struct("doc_id", "sketch")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("mark", "size", F.col("first.doc_id").alias("id"), F.col("first.sketch").alias("sketch"), "copies"),
        "shingle-sets")
    sets = classes.select("id", "sketch")
    buckets, links = _buckets(sets, runs_needed(SIMILARITY, recall))
    # The first document of a bucket comes first, and what resembles it links to it.
    placed = buckets.join(sets, "id").select("path", "id", "sketch").repartition("path").sortWithinPartitions("path", "id")
    candidates = connected_components(placed.mapInArrow(_linked, "id long, other long").union(links))
    members = candidates.join(classes.select("id", "size", "copies"), "id").join(
        rows, F.col("id") == F.col("doc_id"))
    tiles = sorted_groups(_tiles(members), "component", "row", "column")
    found = stored(tiles.mapInArrow(_compared, "id long, links long, other long"), "links")
    similar = found.groupBy("id").agg(F.sum("links").alias("links"))
    grouped = classes.select("mark", "size", "id", "copies").join(similar, "id", "left").join(
        connected_components(found.select("id", "other")), "id", "left").select(
        "mark", "size", F.coalesce("component", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketched.select("doc_id", "mark", "size").join(grouped, ["mark", "size"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
