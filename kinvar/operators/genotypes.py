"""Genotype block to long form: one row per variant line and sample.

The per-file header slots (see ``kinvar.sources.headers``) are joined to the
lines on the file path, then ``inline`` over the slot array picks each sample's
GT and GQ out of the line's ``genotypes`` array.  The whole step is a join plus
a generator, planned as ``Generate`` inside a code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinvar.functions.convert import to_long


def unpivot_genotypes(lines: DataFrame, slots: DataFrame, keep: list[str]) -> DataFrame:
    """One row per line and header slot, with ``sampleID``, ``GT``, ``GQ`` and ``slot``.

    ``lines`` must have ``source_file`` and ``genotypes``; ``slots`` is a header
    slot table (``source_file``, ``slots`` of sample/gt_pos/gq_pos).  ``keep``
    lists the line columns to carry over.  Out-of-range positions give NULL.
    """
    joined = lines.join(slots, "source_file")
    picked = F.transform(
        F.col("slots"),
        lambda s, i: F.struct(
            s["sample"].alias("sampleID"),
            F.get(F.col("genotypes"), s["gt_pos"].cast("int")).alias("_gt"),
            F.get(F.col("genotypes"), s["gq_pos"].cast("int")).alias("_gq"),
            i.cast("long").alias("slot"),
        ),
    )
    return (
        joined.select(*keep, F.inline(picked))
        .withColumn("GT", to_long("_gt"))
        .withColumn("GQ", to_long("_gq"))
        .drop("_gt", "_gq")
    )
