"""Group spelling variants: words that differ by one letter, each led to its most frequent form.

Two words one edit apart share all letters before the edit and all after it.  Words are
therefore grouped by what stands outside a window of letters: first the left half of the
word, then the right half.  A group that is still crowded is split by halving its window, until
the window is one letter wide, so no group grows with the vocabulary.

Within a group the words lie in sorted order, and the edit matrix is computed along it: words
with a common beginning share the rows for it, and a whole range of words is skipped once its
common beginning is more than one edit away.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinvar.llm.common import stored, text_of
from kinvar.llm.components import whole_groups

LEAST_LETTERS = 5
LEAST_COUNT = 3
SLIP_EVERY = 97
GROUP_WORDS = 20_000
WORDS_AT_ONCE = 20_000
COUNTED_AT_ONCE = 500_000

# The letters A-Z, a-z and U+00C0 to U+00FF in Latin-1; only A-Z are lower-cased.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
GROUP = ("length", "head", "tail")


def word_counts(text: str, doc_id: int | None) -> Counter:
    """The words of one text, with slips: one letter is lost where the checksum of id and word says so."""
    found = Counter(text.encode("latin-1", "replace").translate(_LETTERS).split())
    if doc_id is None:
        return found
    start, slips = zlib.crc32(b"%d:" % doc_id), []
    for word in found:
        check = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
        if not check % SLIP_EVERY:
            slips.append((word, check % len(word)))
    lost = [(word[:place] + word[place + 1:], found.pop(word)) for word, place in slips]
    for word, count in lost:
        found[word] += count
    return found


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in total])
        return pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(total.values(), pa.int64())], names=["word", "n"])

    total: Counter = Counter()
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for word, count in word_counts(text.as_py(), doc_id).items():
                if len(word) >= LEAST_LETTERS:
                    total[word] += count
            if len(total) >= COUNTED_AT_ONCE:
                yield rows()
                total.clear()
    yield rows()


def vocabulary(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``word`` and ``n``: the words of at least five letters that occur at least three times in all texts."""
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), text_of(text_column).alias("text"))
    counts = rows.mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= LEAST_COUNT)


def _windowed(words: DataFrame, *windows: tuple[Column, Column]) -> DataFrame:
    """Each word once per window: what stands before it, in it and after it.

    ``length`` is that of the shorter word of a pair; a window is a range of its letters.
    """
    places = F.explode(F.array(*[F.struct(start.alias("start"), end.alias("end")) for start, end in windows]))
    placed = words.select("word", "n", "length", places.alias("at"))
    after = F.col("length") - F.col("at.end")
    return placed.select(
        "length", F.substring("word", F.lit(1), F.col("at.start")).alias("head"),
        F.substring("word", F.length("word") - after + 1, after).alias("tail"),
        F.substring("word", F.col("at.start") + 1, F.length("word") - after - F.col("at.start")).alias("middle"), "word", "n")


def _groups(words: DataFrame) -> DataFrame:
    """The words in groups that hold every pair one edit apart, none of them crowded."""
    letters = F.length("word")
    # A word meets those of its own length and, as the longer one, those with one letter less.
    roles = words.select("word", "n", F.explode(F.array(letters, letters - 1)).alias("length")).where(
        F.col("length") >= LEAST_LETTERS)
    half = F.floor(F.col("length") / 2).cast("int")
    rows, ready = _windowed(roles, (F.lit(0), half), (half, F.col("length"))), []
    start, end = F.length("head"), F.col("length") - F.length("tail")
    half = F.floor((start + end) / 2).cast("int")
    while True:
        crowded = stored(rows.where(end - start > 1).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("words"))
                         .where(F.col("words") > GROUP_WORDS).select(*GROUP), "crowded-groups")
        if crowded.isEmpty():
            return reduce(DataFrame.union, ready, rows)
        ready.append(rows.join(crowded, [*GROUP], "left_anti").select(rows.columns))
        rows = _windowed(rows.join(crowded, [*GROUP], "left_semi"), (start, half), (half, end))


def _pairs(middles: list[bytes], shorter: np.ndarray, closed: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words one edit apart within groups of sorted words: the shorter or equal one, then the other.

    ``shorter`` marks the words of the lesser length, ``closed`` those whose group has letters
    after the window.  All words of the lesser length go along the sorted list together, letter
    by letter.  A state is such a word, a range of the list with a common beginning, and the last
    row of the edit matrix: edits so far without (``even``) and with (``ahead``) one letter more.
    """
    letters = np.frombuffer(b"".join(middles) + b"\0", np.uint8)
    sizes = np.array([len(middle) for middle in middles])
    offsets = np.cumsum(sizes) - sizes
    group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    same = np.ones(len(middles), bool)  # begins like the word before it
    same[starts[:-1]] = False
    word = np.flatnonzero(shorter)
    low, high = starts[group[word]], starts[group[word] + 1]
    even, ahead = np.zeros(len(word), np.int8), np.full(len(word), 2, np.int8)
    longer, found = np.arange(len(middles)), []
    depth = 0
    while len(word):
        # Words that end here come first in their range.
        ends = np.flatnonzero(sizes[low] == depth)
        left = depth - sizes[word[ends]]
        # A letter added at the window's end belongs to the window behind it, if there is one.
        hit = np.where(left == 0, even[ends] == 1, (left == 1) & (ahead[ends] == 1) & ((even[ends] != 1) | ~closed[low[ends]]))
        found.append((word[ends[hit]], low[ends[hit]]))
        # Split the ranges of the rest by the next letter.
        longer = longer[sizes[longer] > depth]
        before = longer - 1
        follows = same[longer] & (sizes[before] > depth)
        follows &= letters[offsets[longer] + depth] == letters[np.where(follows, offsets[before] + depth, 0)]
        same[longer] = follows
        heads = longer[~follows]
        first, last = np.searchsorted(heads, low), np.searchsorted(heads, high)
        count = last - first
        state = np.repeat(np.arange(len(word)), count)
        child = np.arange(len(state)) - np.repeat(np.cumsum(count) - count, count) + first[state]
        low = heads[child]
        high = np.minimum(np.append(heads, len(middles))[child + 1], high[state])
        word, even, ahead = word[state], even[state], ahead[state]
        letter = letters[offsets[low] + depth]

        def differs(place: int) -> np.ndarray:
            inside = (place >= 0) & (place < sizes[word])
            return ~inside | (letters[np.where(inside, offsets[word] + place, 0)] != letter)

        ahead = np.minimum(ahead + differs(depth - 1), even + 1)
        even = even + differs(depth)
        near = np.minimum(even, ahead) <= 1
        word, low, high, even, ahead = word[near], low[near], high[near], even[near], ahead[near]
        depth += 1
    return tuple(np.concatenate(part) for part in zip(*found, strict=True)) if found else (word, low)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word with near words in its group: how many, and the most frequent of them."""
    for (lengths, _, tails, middles, words, counts), starts in whole_groups(batches, len(GROUP), WORDS_AT_ONCE):
        words = [word.encode("latin-1") for word in words]
        shorter = np.array([len(word) for word in words]) == np.array(lengths)
        one, other = _pairs([middle.encode("latin-1") for middle in middles], shorter,
                            np.array([bool(tail) for tail in tails]), np.array(starts))
        # Words of equal length find each other; a longer one is only found.
        added = ~shorter[other]
        target, near = np.concatenate([one, other[added]]), np.concatenate([other, one[added]])
        place = np.empty(len(words), np.int64)
        place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        counts = np.array(counts)
        order = np.lexsort((place[near], -counts[near], target))
        target, first, number = np.unique(target[order], return_index=True, return_counts=True)
        best = near[order][first]
        texts = [[words[i].decode("latin-1") for i in rows] for rows in (target.tolist(), best.tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(texts[0], pa.string()), pa.array(counts[target]), pa.array(number), pa.array(texts[1], pa.string()),
             pa.array(counts[best])], names=["word", "n", "n_near", "form", "form_n"])


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for every word with a form: the end of its chain of forms.

    Each round doubles the steps taken; a form is at least twice as frequent as its word, so chains are short.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """The near words and the likely intended form of every word of a vocabulary (``word``, ``n``).

    ``n_near`` counts the words one inserted, deleted or replaced letter away.  ``form`` is the
    most frequent of them, ties by code-point order, if it is at least twice as frequent as the
    word, and ``form_n`` its count; else both are NULL.  ``root`` is where the forms of forms end.
    An empty vocabulary gives no rows.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    grouped = _groups(words).repartition(*GROUP).sortWithinPartitions(*GROUP, "middle")
    near = grouped.mapInArrow(_compared, "word string, n long, n_near long, form string, form_n long")
    alone = words.select("word", "n", F.lit(0).cast("long"), F.lit(None).cast("string"), F.lit(None).cast("long"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("rank"), "form")))
    joined = near.union(alone).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= 2 * F.col("n")
    found = stored(joined.select("word", "n", "n_near", F.when(frequent, F.col("best.form")).alias("form"),
                                 F.when(frequent, -F.col("best.rank")).alias("form_n")), "variants")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
