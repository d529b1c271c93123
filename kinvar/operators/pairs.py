"""Compound-heterozygote pair selection and annotation.

A pair names two member records.  Each pair is turned into one row per distinct
member key and equi-joined once to the records, which replaces the
``var_dbID = v1 OR var_dbID = v2`` join.  The joined rows carry one boolean per
record class plus the columns an annotation shows; a window over the pair id
(at most two rows per group) then tells whether either or both members are in
each class, and whether every member was found.  One shuffle of the records
serves the selection and the annotation alike.

:func:`member_flags` and :func:`pairs_with_members` give the same selection as
two joins of a narrow flag table on ``v1`` and on ``v2``.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinvar.functions.predicates import holds

PAIR_COLUMNS = ("var_dbID", "pid", "tot_aff", "gene", "v1", "v2", "num_aff")


def member_flags(records: DataFrame, classes: Mapping[str, Column]) -> DataFrame:
    """``var_dbID`` plus one definite boolean per record class."""
    return records.select(
        F.col("var_dbID").alias("_member"),
        *[holds(pred).alias(name) for name, pred in classes.items()],
    )


def pairs_with_members(pairs: DataFrame, flags: DataFrame) -> DataFrame:
    """Pairs whose two members both have a flag row, with ``m1_<class>`` and ``m2_<class>``.

    A self pair (``v1 = v2``) matches the same flag row twice, so its one member
    counts as both.  Pairs with a member absent from ``flags`` are dropped.
    """
    names = [c for c in flags.columns if c != "_member"]
    m1 = flags.select(F.col("_member").alias("v1"), *[F.col(c).alias(f"m1_{c}") for c in names])
    m2 = flags.select(F.col("_member").alias("v2"), *[F.col(c).alias(f"m2_{c}") for c in names])
    return pairs.join(m1, "v1").join(m2, "v2")


def either_member(name: str) -> Column:
    return F.col(f"m1_{name}") | F.col(f"m2_{name}")


def both_members(name: str) -> Column:
    return F.col(f"m1_{name}") & F.col(f"m2_{name}")


def explode_pair_members(pairs: DataFrame) -> DataFrame:
    """One row per pair and distinct member key (``member_key``); a self pair gives one row."""
    return pairs.select(
        *[c for c in pairs.columns if c not in ("v1", "v2")],
        F.explode(F.array_distinct(F.array("v1", "v2"))).alias("member_key"),
    )


def annotate_members(pairs: DataFrame, records: DataFrame, member_columns: list[str]) -> DataFrame:
    """Join each pair's member records: one row per pair and existing member record.

    Pair columns keep their names; ``member_columns`` are taken from the record.
    An unknown member gives no row.
    """
    members = explode_pair_members(pairs)
    rec = records.select(F.col("var_dbID").alias("member_key"), *member_columns)
    return members.join(rec, "member_key")


def flag_pair_members(pairs: DataFrame, records: DataFrame, classes: Mapping[str, Column],
                      member_columns: Sequence[str] = ()) -> DataFrame:
    """One row per pair and member record, with per-pair ``any_<class>`` and ``all_<class>``.

    Only pairs whose every distinct member has a row in ``records`` are kept, so
    with the rare records this is the rare-pair set.  A self pair has one member,
    which counts as both.  ``member_columns`` are carried from the record.
    """
    members = pairs.select(*PAIR_COLUMNS, F.explode(F.array_distinct(F.array("v1", "v2"))).alias("member_key"))
    rec = records.select(
        F.col("var_dbID").alias("member_key"),
        *[holds(pred).alias(f"is_{name}") for name, pred in classes.items()],
        *member_columns,
    )
    per_pair = Window.partitionBy("var_dbID")
    joined = members.join(rec, "member_key")
    n_members = F.size(F.array_distinct(F.array("v1", "v2")))
    flagged = joined.select(
        "*",
        F.count(F.lit(1)).over(per_pair).alias("_found"),
        *[F.bool_or(f"is_{name}").over(per_pair).alias(f"any_{name}") for name in classes],
        *[F.bool_and(f"is_{name}").over(per_pair).alias(f"all_{name}") for name in classes],
    )
    return flagged.where(F.col("_found") == n_members).drop("_found", *[f"is_{name}" for name in classes])


def one_row_per_pair(flagged: DataFrame) -> DataFrame:
    """The pair rows of :func:`flag_pair_members` output (its ``v1`` member row)."""
    return flagged.where(F.col("member_key") == F.col("v1")).select(*PAIR_COLUMNS)
