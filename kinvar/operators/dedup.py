"""Key deduplication by load order.

The loader keeps the first row loaded for a key; a few per-file maps keep the
last.  Both are a ``row_number`` over the key.  Catalyst plans a rank-1 filter
as a partial ``WindowGroupLimit`` before the shuffle and a final one after it, so
a hot key (a gene listed by every pedigree) sends at most one row per map task
to its reducer.  ``dropDuplicates`` would keep an arbitrary row instead.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinvar.schema import LOAD_ORDER

_RANK = "_kinvar_rank"


def _order(order: Sequence[str | Column], descending: bool) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return [c.desc() for c in cols] if descending else [c.asc() for c in cols]


def first_wins(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = LOAD_ORDER) -> DataFrame:
    """Keep one row per key: the first by ``order``.  NULL key parts are equal."""
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending=False))
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def last_wins(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep one row per key: the last by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending=True))
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def later_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str] = LOAD_ORDER,
               kept: Sequence[str] = ()) -> DataFrame:
    """The rows first-wins drops, each with ``kept_<c>`` columns from its key's kept row.

    The kept rows come from :func:`first_wins` (limited before its shuffle); every
    row is then equi-joined to its key's kept row, a join whose one-row-per-key side
    adaptive execution can broadcast or replicate when one key holds many copies.
    """
    winners = first_wins(df, keys, order).select(
        *keys, *[F.col(c).alias(f"_first_{c}") for c in order],
        *[F.col(c).alias(f"kept_{c}") for c in kept],
    )
    joined = df.join(winners, [df[k].eqNullSafe(winners[k]) for k in keys]).drop(*[winners[k] for k in keys])
    is_kept = None
    for c in order:
        same = F.col(c).eqNullSafe(F.col(f"_first_{c}"))
        is_kept = same if is_kept is None else is_kept & same
    return joined.where(~is_kept).drop(*[f"_first_{c}" for c in order])
