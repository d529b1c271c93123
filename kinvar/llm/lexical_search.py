"""Ranked lexical search: the best documents for each of a set of query texts.

A term weighs the more the fewer documents hold it, and a document gains from a term by how
often it holds it for its length.  All scores are whole numbers, so a ranking never depends on
the order of summation.

Queries are taken in blocks.  The terms of a block are numbered, which keeps the vocabulary
compact, and one pass over the documents keeps only those terms' occurrences.  A second pass
multiplies tiles: weights of the queries by impacts of some documents, for some thousand terms
at a time, in double precision.  Tiles are cut so that no sum of products reaches 2^53, up to
which doubles hold every whole number.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinvar.llm.best import Best
from kinvar.llm.common import stored, text_of

RESULTS = 20
TILE_TERMS = 4096
TILE_DOCUMENTS = 1024
BLOCK_QUERIES = 1000
BLOCK_CHARACTERS = 1 << 22
# An impact stays below a million, so weights that sum to less than this keep a tile's sums below 2^53.
TILE_WEIGHT = (1 << 53) // 1_000_000

# ASCII letters and digits and all bytes of other characters belong to terms; only A-Z are lower-cased.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                    for c in range(256))


def terms(text: str) -> list[bytes]:
    """The terms of a text in their order."""
    return text.encode("utf-8", "replace").translate(_TERM_BYTES).split()


def _postings(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and which of the vocabulary it holds how often."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            sizes, held, times = [], [], []
            for text in batch.column(1):
                found = terms(text.as_py())
                sizes.append(len(found))
                known, counts = np.unique([number[term] for term in found if term in number], return_counts=True)
                held.append(known.astype("<u4").tobytes())
                times.append(counts.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(held, pa.binary()), pa.array(times, pa.binary())],
                names=["doc_id", "size", "terms", "times"])

    return documents.mapInArrow(work, "doc_id long, size long, terms binary, times binary")


def _holders(postings: DataFrame, width: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += np.bincount(_numbers(batch.column(0)), minlength=width)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "holders"])

    counts = postings.select("terms").mapInArrow(work, "term long, holders long").groupBy("term").agg(F.sum("holders").alias("n"))
    found = counts.toArrow()
    holders = np.zeros(width, np.int64)
    holders[found["term"].to_numpy()] = found["n"].to_numpy()
    return holders


def _numbers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").astype(np.int64)


def weight(documents: int, holders: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def weight_tiles(queries: list[Counter], weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Tiles of terms, rising, and the weight of each of them for each query.

    A term that a query repeats so often that its weight alone would pass the limit takes several columns.
    """
    columns: list[tuple[int, dict[int, int]]] = []
    for term in range(len(weights)):
        left = {q: counts[term] for q, counts in enumerate(queries) if counts[term]} if weights[term] else {}
        most = TILE_WEIGHT // max(1, int(weights[term]))
        while left:
            columns.append((term, {q: min(n, most) * int(weights[term]) for q, n in left.items()}))
            left = {q: n - most for q, n in left.items() if n > most}
    tiles, start, sums = [], 0, Counter()
    for end, (_, column) in enumerate(columns):
        if end - start == TILE_TERMS or any(sums[q] + w > TILE_WEIGHT for q, w in column.items()):
            tiles.append(columns[start:end])
            start, sums = end, Counter()
        sums.update(column)
    tiles.append(columns[start:])
    dense = []
    for tile in tiles:
        values = np.zeros((len(queries), len(tile)))
        for place, (_, column) in enumerate(tile):
            values[list(column), place] = list(column.values())
        dense.append((np.array([term for term, _ in tile], np.int64), values))
    return dense


def _ranked(postings: DataFrame, tiles: list, documents: int, all_terms: int, queries: int, results: int) -> DataFrame:
    """The best documents of each task for every query of a block."""
    shared = postings.sparkSession.sparkContext.broadcast(tiles)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries, results, 0, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCUMENTS):
                part = batch.slice(start, TILE_DOCUMENTS)
                ids, held = part.column(0).to_numpy(), part.column(2).to_pylist()
                owner = np.repeat(np.arange(len(ids)), [len(one) // 4 for one in held])
                term, times = _numbers(part.column(2)), _numbers(part.column(3))
                length = 75 + 25 * part.column(1).to_numpy() * documents // all_terms
                impact = 1_000_000_000 * times // (1000 * times + 12 * length[owner])
                scores = np.zeros((queries, len(ids)), np.int64)
                for columns, weights in shared.value:
                    first, last = np.searchsorted(columns, term), np.searchsorted(columns, term, "right")
                    tile = np.zeros((len(columns), len(ids)))
                    for again in range(int((last - first).max(initial=0))):
                        here = first + again < last
                        tile[first[here] + again, owner[here]] = impact[here]
                    scores += (weights @ tile).astype(np.int64)
                query, place = np.nonzero((scores > 0) & (scores >= best.scores[:, -1:]))
                if len(query):
                    best.add(query, scores[query, place], ids[place])
        query, ids, scores = best.rows()
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"])

    return postings.where("doc_id IS NOT NULL AND length(terms) > 0").mapInArrow(work, "query long, doc_id long, score long")


def search(documents: DataFrame, queries: DataFrame, id_column: str = "doc_id", text_column: str = "text",
           query_id: str = "item_id", query_text: str = "text", results: int = RESULTS) -> DataFrame:
    """The highest-scoring documents for every query: the query's id, ``rank``, ``doc_id`` and ``score``.

    Ranks start at 1, equal scores go by rising ``doc_id``, and only scores above 0 count.  A NULL
    text has no terms; queries without terms, and empty tables, give no rows.  Repeated rows of
    documents are ranked each by itself; repeated queries count once, and different texts under
    one id are queries of their own.  Documents without an id count in the statistics but are not
    returned.  Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), text_of(text_column).alias("text"))
    asked = stored(queries.select(F.col(query_id).alias("id"), text_of(query_text).alias("text")).distinct(), "search-queries")
    number, characters = asked.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(number / BLOCK_QUERIES), math.ceil(characters / BLOCK_CHARACTERS))
    block = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    found = [_block_results(rows, asked.where(block == i), results) for i in range(blocks)]
    return reduce(DataFrame.union, found).withColumnRenamed("id", query_id)


def _block_results(documents: DataFrame, queries: DataFrame, results: int) -> DataFrame:
    texts = queries.orderBy("id", "text").toArrow()
    vocabulary: dict[bytes, int] = {}
    wanted = [Counter(vocabulary.setdefault(term, len(vocabulary)) for term in terms(text))
              for text in texts["text"].to_pylist()]
    postings = stored(_postings(documents, vocabulary), "postings")
    total, all_terms = postings.where("size > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(1))).first()
    weights = np.array([weight(total, holders) for holders in _holders(postings, len(vocabulary)).tolist()], np.int64)
    best = stored(_ranked(postings, weight_tiles(wanted, weights), total, all_terms, len(wanted), results), "search-results")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)
    names = documents.sparkSession.createDataFrame(
        texts.select(["id"]).append_column("query", pa.array(range(len(wanted)), pa.int64())))
    return ranked.join(names, "query").select("id", "rank", "doc_id", "score")
