"""Document likelihood under a subword unigram model, summed over all segmentations.

The pieces come from an existing vocabulary.  Its scores only rank them, so they serve as a
first guess, and one expectation-maximisation step over all training words turns them into
probabilities.  No piece crosses a word's start, so a text's probability is the product of
its words' probabilities, each the sum over every way to segment the word.

Counts, piece weights and word probabilities are tables over the corpus's distinct words.
Words that make up at least a millionth of the corpus, of which there cannot be more than
about a million, are sent to all tasks; the others are scored by a join on the word.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinvar.llm.common import stored, text_of

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
NOT_TEXT = re.compile("</?s>|<unk>|<0x[0-9A-F]{2}>")  # pieces that stand for something else than their characters
END = b""  # stands for the end of a text, which is a token too
FREQUENT_SHARE = 2.0 ** -20
DISTINCT_IN_MEMORY = 500_000
SMOOTHING = 0.1


def tokens(text: str) -> list[bytes]:
    """The words of a text, with ASCII letters in lower case, and its end."""
    return [*text.encode("utf-8", "replace").lower().split(), END]


class Lattice:
    """Log probabilities of pieces, and of words over all their segmentations.

    Words are taken many at a time: for each start and length, one look-up finds which of them
    have a piece there.  Pieces and their beginnings are found by a 64-bit hash of their characters,
    and a word is looked up only as long as some piece begins with what was read.
    """

    HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
    WORDS_AT_ONCE = 8192

    def __init__(self, pieces: dict[str, float]):
        self.names = list(pieces)
        self.scores = np.array(list(pieces.values()))
        self.place = {name: i for i, name in enumerate(self.names)}
        self.longest = max(map(len, pieces))
        beginnings: dict[int, int] = {}  # hash -> piece, or -1 where pieces only begin so
        for name, i in self.place.items():
            if NOT_TEXT.fullmatch(name):
                continue
            value = 0
            for character in name:
                value = (value * int(self.HASH_FACTOR) + ord(character)) & ((1 << 64) - 1)
                beginnings.setdefault(value, -1)
            beginnings[value] = i
        self.hashes = np.array(sorted(beginnings), np.uint64)
        self.pieces = np.array([beginnings[value] for value in self.hashes.tolist()])

    def _groups(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Words of similar length: their places, lengths and characters, a row for each position, padded with zeros."""
        texts = [WORD_START + word.decode("utf-8", "replace").replace("\0", "\ufffd") for word in words]
        order = sorted((i for i, word in enumerate(words) if word != END), key=lambda i: len(texts[i]))
        while order:
            most = len(texts[order[0]]) * 3 // 2 + 4
            size = next((n for n, i in enumerate(order[:self.WORDS_AT_ONCE]) if len(texts[i]) > most),
                        min(len(order), self.WORDS_AT_ONCE))
            group, order = order[:size], order[size:]
            width = len(texts[group[-1]])
            codes = np.frombuffer("".join(texts[i].ljust(width, "\0") for i in group).encode("utf-32-le"), "<u4")
            yield np.array(group), np.array([len(texts[i]) for i in group]), codes.reshape(size, width).T.astype(np.uint64, order="C")

    def _edges(self, codes: np.ndarray, start: int) -> Iterator[tuple[int, np.ndarray, np.ndarray | None, np.ndarray]]:
        """The edges from one position: their end, the words that have them, the pieces and the scores.

        A character that is no piece is spelt in bytes; such edges name no piece.
        """
        rows = np.flatnonzero(codes[start])
        value = np.zeros(len(rows), np.uint64)
        for end in range(start + 1, min(start + self.longest, len(codes)) + 1):
            value = value * self.HASH_FACTOR + codes[end - 1, rows]
            near = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
            begins = self.hashes[near] == value
            pieces = np.where(begins, self.pieces[near], -1)
            whole = pieces >= 0
            if whole.any():
                yield end, rows[whole], pieces[whole], self.scores[pieces[whole]]
            if end == start + 1 and not whole.all():
                odd = rows[~whole]
                yield end, odd, None, np.array([self.scores[self._spelt(code)].sum() for code in codes[start, odd]])
            rows, value = rows[begins], value[begins]
            if not len(rows):
                break

    def _spelt(self, code: int) -> list[int]:
        return [self.place[name] for name in _byte_names(chr(int(code)))]

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithm of each token's probability, by forward recursion."""
        found = np.full(len(words), self.scores[self.place["</s>"]])
        for places, lengths, codes in self._groups(words):
            reached = np.full((len(codes) + 1, codes.shape[1]), -np.inf)
            reached[0] = 0
            for start in range(len(codes)):
                for end, rows, _, scores in self._edges(codes, start):
                    reached[end, rows] = np.logaddexp(reached[end, rows], reached[start, rows] + scores)
            found[places] = reached[lengths, np.arange(codes.shape[1])]
        return found

    def expected(self, words: list[bytes], times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in so many copies of the words."""
        counts = np.zeros(len(self.names))
        counts[self.place["</s>"]] = sum(n for word, n in zip(words, times, strict=True) if word == END)
        for places, lengths, codes in self._groups(words):
            reached = np.full((len(codes) + 1, codes.shape[1]), -np.inf)
            reached[0] = 0
            edges = []
            for start in range(len(codes)):
                for edge in self._edges(codes, start):
                    end, rows, _, scores = edge
                    reached[end, rows] = np.logaddexp(reached[end, rows], reached[start, rows] + scores)
                    edges.append((start, *edge))
            # The share of each word's copies whose segmentation passes a position, from the end back.
            share = np.zeros_like(reached)
            share[lengths, np.arange(codes.shape[1])] = times[places]
            for start, end, rows, pieces, scores in reversed(edges):
                part = share[end, rows] * np.exp(reached[start, rows] + scores - reached[end, rows])
                share[start, rows] += part
                if pieces is not None:
                    counts += np.bincount(pieces, part, len(counts))
                else:
                    for row, weight in zip(rows, part, strict=True):
                        np.add.at(counts, self._spelt(codes[start, row]), weight)
        return counts


def _byte_names(character: str) -> list[str]:
    return [f"<0x{byte:02X}>" for byte in character.encode("utf-8", "replace")]


def first_guess(path: str) -> dict[str, float]:
    """The vocabulary's pieces with probabilities that fall with their rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    ranks = [max(0.0, -model.get_score(i)) if not (model.is_byte(i) or model.is_control(i)) else len(names)
             for i in range(len(names))]
    return _normalised({name: 1 / (10 + min(rank, 10.0 * len(names))) for name, rank in zip(names, ranks, strict=True)})


def _normalised(weights: dict[str, float]) -> dict[str, float]:
    total = sum(weights.values())
    return {piece: math.log(weight / total) for piece, weight in weights.items()}


def word_counts(documents: DataFrame) -> DataFrame:
    """``word``, ``seen`` (times in training documents) and ``times`` (in all); reads id, held_out, text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        other: Counter[bytes] = Counter()

        def rows() -> Iterator[pa.RecordBatch]:
            for counts, trained in ((seen, True), (other, False)):
                times = pa.array(counts.values(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(counts.keys(), pa.binary()), times if trained else pa.array([0] * len(times), pa.int64()), times],
                    names=["word", "seen", "times"])
                counts.clear()

        for batch in batches:
            for held_out, text in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                (other if held_out else seen).update(tokens(text.as_py()))
                if len(seen) + len(other) > DISTINCT_IN_MEMORY:
                    yield from rows()
        yield from rows()

    partial = documents.mapInArrow(count, "word binary, seen long, times long")
    return partial.groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("times").alias("times"))


def learn_pieces(counts: DataFrame, path: str) -> Lattice:
    """One expectation-maximisation step over all training words.

    Only the sums per piece, as many as the vocabulary has, come to the driver.
    """
    guess = first_guess(path)
    lattice = Lattice(guess)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(guess))
        for batch in batches:
            sums += lattice.expected(batch.column(0).to_pylist(), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(lattice.names), pa.array(sums)], names=["piece", "weight"])

    sums = counts.where("seen > 0").select("word", "seen").mapInArrow(expect, "piece string, weight double")
    found = dict(sums.groupBy("piece").agg(F.sum("weight")).collect())
    return Lattice(_normalised({piece: found.get(piece, 0.0) + SMOOTHING for piece in guess}))


def score_documents(documents: DataFrame, held_out: Column, vocabulary: str | None = None,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document by a model of those that are not ``held_out``.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (add-one word unigram) and ``score``
    (subword lattice), both log10 probabilities.  A NULL or empty text is its end alone.
    Without any training document the first guess scores.  ``vocabulary`` is the path of a
    sentencepiece model, by default the one in the folder TOKENIZER_DIR.
    """
    path = vocabulary or str(Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE)
    rows = documents.select(
        F.col(id_column).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        text_of(text_column).alias("text"))
    counts = stored(word_counts(rows), "word-counts")
    sums = counts.agg(F.sum("seen"), F.count_if(F.col("seen") > 0), F.sum("times")).first()
    train_tokens, distinct, all_tokens = (value or 0 for value in sums)
    lattice = learn_pieces(counts, path)

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prices = lattice.log_probabilities(batch.column(0).to_pylist()) / math.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prices, pa.float64())],
                                             names=["word", "seen", "times", "price"])

    priced = stored(counts.mapInArrow(price, "word binary, seen long, times long, price double"), "word-prices")
    frequent = priced.where(F.col("times") >= all_tokens * FREQUENT_SHARE).select("word", "seen", "price")
    floor = math.log10(train_tokens + distinct + 1)
    frequent_words = frequent.collect()
    # Place 0 stands for every word that is not frequent.
    places = {bytes(word): i for i, (word, _, _) in enumerate(frequent_words, 1)}
    worth = np.array([(0, 0, 0), *((seen > 0, math.log10(seen + 1) - floor, price) for _, seen, price in frequent_words)], float)
    shared = documents.sparkSession.sparkContext.broadcast((places, worth.T.copy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (places, (known, bases, prices)), row = shared.value, TaskContext.get().partitionId() << 33
        for batch in batches:
            heads, rare = [], []
            for doc_id, held, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                words = tokens(text)
                at = np.fromiter(map(places.get, words, repeat(0)), np.int64, len(words))
                heads.append((row, doc_id, held, len(words), int(known[at].sum()), bases[at].sum(), prices[at].sum()))
                others = Counter(words[i] for i in np.flatnonzero(at == 0))
                rare.extend((row, word, times) for word, times in others.items())
                row += 1
            yield _batch(heads, (0, 3, 4, 5, 6, 7, 8))
            if rare:
                yield _batch(rare, (0, 1, 2))

    id_type = rows.schema["doc_id"].dataType.simpleString()
    fields = (f"row long, word binary, times long, doc_id {id_type}, held_out boolean, n_tokens long, "
              "n_known long, base_score double, score double")
    id_arrow = pa.string() if id_type == "string" else pa.int32() if id_type == "int" else pa.int64()
    kinds = (pa.int64(), pa.binary(), pa.int64(), id_arrow, pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
    names = [field.split()[0] for field in fields.split(", ")]

    def _batch(entries: list[tuple], places: tuple[int, ...]) -> pa.RecordBatch:
        columns = dict(zip(places, zip(*entries, strict=True), strict=True)) if entries else {}
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[i], kind) if i in columns else pa.nulls(len(entries), kind) for i, kind in enumerate(kinds)],
            names=names)

    parts = stored(rows.mapInArrow(score, fields), "score-parts")
    times = F.col("times")
    rare = parts.where("word IS NOT NULL").select("row", "word", "times").join(
        priced.select("word", "seen", "price"), "word").select(
        "row", F.lit(None).cast(id_type).alias("doc_id"), F.lit(None).cast("boolean").alias("held_out"),
        F.lit(None).cast("long").alias("n_tokens"), F.when(F.col("seen") > 0, times).otherwise(0).alias("n_known"),
        (times * (F.log10(F.col("seen") + 1) - F.lit(floor))).alias("base_score"), (times * F.col("price")).alias("score"))
    heads = parts.where("word IS NULL").select(*rare.columns)
    return heads.union(rare).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"), F.sum("score").alias("score")).drop("row")
