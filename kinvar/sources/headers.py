"""Per-file genotype headers.

Every variant file has its own genotype block of ``GT_<sample>`` and
``GQ_<sample>`` columns, so positions are resolved once per file here and the
small per-file result is joined to the lines.  All work is done with
higher-order array functions, with no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _positions(prefix: str) -> Column:
    """Array of (name, pos) for header columns starting with ``prefix``, in header order."""
    indexed = F.transform(
        F.col("genotype_columns"), lambda name, i: F.struct(name.alias("name"), i.alias("pos"))
    )
    return F.filter(indexed, lambda s: s["name"].startswith(prefix))


def header_slots_by_position(headers: DataFrame) -> DataFrame:
    """``source_file``, ``slots``, ``n_samples``, ``header_width``: the i-th GT column paired with the i-th GQ column.

    A slot has ``sample`` (GT name without ``GT_``), ``gt_pos`` and ``gq_pos``
    (0-based; ``gq_pos`` NULL when there is no i-th GQ column) and ``name_match``
    (the GQ column names the same sample).
    """
    gts = _positions("GT_")
    gqs = _positions("GQ_")
    with_arrays = headers.select("source_file", gts.alias("_gts"), gqs.alias("_gqs"),
                                 F.size("genotype_columns").alias("header_width"))

    def slot(gt: Column, i: Column) -> Column:
        gq = F.get(F.col("_gqs"), i)
        sample = F.substr(gt["name"], F.lit(4))
        return F.struct(
            sample.alias("sample"),
            gt["pos"].cast("long").alias("gt_pos"),
            gq["pos"].cast("long").alias("gq_pos"),
            F.coalesce(F.substr(gq["name"], F.lit(4)) == sample, F.lit(False)).alias("name_match"),
        )

    return with_arrays.select(
        "source_file",
        F.transform(F.col("_gts"), slot).alias("slots"),
        F.size("_gts").cast("long").alias("n_samples"),
        F.size("_gqs").cast("long").alias("n_gq"),
        "header_width",
    )


def scan_headers(headers: DataFrame) -> DataFrame:
    """One row per file and GT column: sample, GT and GQ positions, whether the names agree."""
    slots = header_slots_by_position(headers)
    return slots.select("source_file", "n_samples", F.inline("slots")).select(
        "source_file", "sample", "gt_pos", "gq_pos", "name_match", "n_samples",
    )
