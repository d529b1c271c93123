"""Mix sources to target weights by balanced (cube-method) sampling.

Every document starts with the inclusion probability that its source needs.  The flight
phase walks a source's documents with three undecided at a time and moves their
probabilities along the direction that changes neither their expected number nor their
expected size, until one of them reaches 0 or 1 and the next takes its place.  Documents
come by falling size and in blocks, so the two of each block that stay undecided are short;
they are landed on the choice that leaves the size closest to its target.

Documents that are long next to a block are decided before all others of their source.  What
they take more or less than expected changes the rate of the rest, so every block of the source
makes up for a part of it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinvar.llm.common import stored, text_of, words

# A source is sampled in blocks of about this many documents, so that a hot source is spread over tasks.
BLOCK_DOCUMENTS = 2_000
# A document is long if it holds more than one part in so many of an average block's words.
LONG_PARTS = 20
MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)
_SETTLED = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The size each source should have in the mix.

    ``sizes`` has one row per source, with ``source`` and ``source_size``.  Sources take
    ``weights`` in turn, in code-point order with NULL last, and share the sum of all sizes by
    weight.  A target stops at ``most`` times its source, and the others share the rest.
    """
    order = F.struct(F.col("source").isNull(), F.col("source"))
    turn = F.row_number().over(Window.orderBy(order)) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    # Sources in the order in which a rising water level would fill them to their bound.
    full_at = F.col("source_size") * most / F.col("weight")
    ranked = weighted.withColumn("full_at", full_at).withColumn("rank", F.row_number().over(Window.orderBy("full_at", order)))
    before = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total, weight = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    filled = F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0))
    left = weight - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = ranked.withColumn("level", (total - filled) / left)
    fits = F.when(F.col("level") <= F.col("full_at"), F.col("rank"))
    level = F.min_by("level", fits).over(everything)
    return levels.select(
        "source", "source_size",
        F.least(F.col("source_size") * F.lit(float(most)), F.coalesce(level, F.lit(0.0)) * F.col("weight")).alias("target"))


def mix_sources(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``copies`` and ``taken`` (``size`` times ``copies``).  A NULL text has no words,
    NULL is a source of its own, a source without words has target 0 and is not taken.  The
    choice depends on the rows alone, so reruns agree.  Other columns are ignored.
    """
    sized = stored(documents.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        F.size(words(text_of(text_column))).cast("long").alias("size")), "mix-sizes")
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = (
        source_targets(by_source).alias("t")
        .join(by_source.select("source", "n").alias("n"), F.expr("t.source <=> n.source"))
        .select(F.col("t.source").alias("of"), "source_size", "target", "n")
    )
    planned = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK_DOCUMENTS))
        .withColumn("mark", F.xxhash64("doc_id", "size"))
    )
    is_long = F.col("size") * F.col("blocks") * LONG_PARTS > F.col("source_size")
    # A source has fewer than LONG_PARTS long documents a block.
    long_blocks = F.ceil(F.col("blocks") * LONG_PARTS / BLOCK_DOCUMENTS)
    long = stored(_flight(planned.where(is_long), F.col("target") / F.col("source_size"), long_blocks), "mix-long")
    decided = long.groupBy(F.col("source").alias("of")).agg(
        F.sum("size").alias("long_size"), F.sum("taken").alias("long_taken"))
    others = planned.where(~is_long).join(decided, F.col("source").eqNullSafe(F.col("of")), "left").na.fill(
        0, ["long_size", "long_taken"])
    rate = F.try_divide(F.col("target") - F.col("long_taken"), F.col("source_size") - F.col("long_size"))
    within = F.least(F.greatest(F.coalesce(rate, F.lit(0.0)), F.lit(0.0)), F.lit(float(MOST_REPEATS)))
    return long.union(_flight(others, within, F.col("blocks")))


def _flight(rows: DataFrame, rate: Column, blocks: Column) -> DataFrame:
    """Decide how often to take each document so that each block of a source takes ``rate`` times its words."""
    def fly(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "mark", "doc_id"], ascending=[False, True, True], kind="stable")
        block["chance"] = balanced(block["chance"].tolist(), block["size"].tolist(), block["mark"].tolist())
        return block[columns]

    kept = ["doc_id", "source", "size", "source_size", "target"]
    columns = [*kept, "whole", "chance"]
    planned = rows.withColumn("rate", rate).select(
        *kept, "mark", F.floor("rate").alias("whole"), (F.col("rate") - F.floor("rate")).alias("chance"),
        F.pmod("mark", blocks).alias("block"))
    copies = (F.col("whole") + F.col("chance")).cast("long")
    return planned.groupBy("source", "block").applyInPandas(fly, planned.select(columns).schema).select(
        *kept, copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def balanced(chances: list[float], sizes: list[int], marks: list[int]) -> list[float]:
    """Move the probabilities ``chances`` to 0 or 1, keeping their sum and their size-weighted sum.

    Documents come by falling size.  One that is more than twice as large as those that follow
    could hardly move with them, so it is landed by its probability, and the next documents
    take over the words that this adds or lacks.  The last two are settled together.  ``marks``
    are the random bits, one 64-bit number per document.
    """
    chances = list(chances)
    pending: list[int] = []
    owed = 0.0  # words by which landed documents fell short of their expectation
    for new, size in enumerate(sizes):
        for old in [i for i in pending if sizes[i] > 2 * size]:
            landed = float(_bits(marks[old]) < chances[old])
            owed += (chances[old] - landed) * sizes[old]
            chances[old] = landed
            pending.remove(old)
        if owed and size and 0 < chances[new] < 1:
            lifted = min(1.0, max(0.0, chances[new] + owed / size))
            owed -= (lifted - chances[new]) * size
            chances[new] = lifted
        if not _SETTLED < chances[new] < 1 - _SETTLED:
            chances[new] = float(round(chances[new]))
            continue
        pending.append(new)
        if len(pending) == 3:
            _step(chances, sizes, pending, _bits(marks[new]))
            pending = [i for i in pending if 0 < chances[i] < 1]
    if pending:
        _land(chances, sizes, pending, owed)
    return chances


def _bits(mark: int) -> float:
    """A number from 0 to 1 out of a 64-bit mark."""
    return ((mark * 0x9E3779B97F4A7C15) & ((1 << 64) - 1)) / (1 << 64)


def _step(chances: list[float], sizes: list[int], at: list[int], luck: float) -> None:
    """Move three probabilities along the null space of the two totals until one is settled."""
    a, b, c = (sizes[i] for i in at)
    way = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
    up = min(((1 - chances[i]) / w if w > 0 else chances[i] / -w) for i, w in zip(at, way, strict=True) if w)
    down = min((chances[i] / w if w > 0 else (1 - chances[i]) / -w) for i, w in zip(at, way, strict=True) if w)
    move = up if luck * (up + down) < down else -down
    for i, w in zip(at, way, strict=True):
        moved = chances[i] + move * w
        chances[i] = 0.0 if moved < _SETTLED else 1.0 if moved > 1 - _SETTLED else moved


def _land(chances: list[float], sizes: list[int], at: list[int], owed: float) -> None:
    """Settle the last probabilities so that the size, with the words owed, misses its expectation by the least."""
    expected = owed + sum(chances[i] * sizes[i] for i in at)

    def miss(choice: int) -> float:
        return abs(expected - sum(sizes[i] for bit, i in enumerate(at) if choice >> bit & 1))

    best = min(range(1 << len(at)), key=miss)
    for bit, i in enumerate(at):
        chances[i] = float(best >> bit & 1)
