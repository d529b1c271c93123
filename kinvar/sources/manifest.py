"""Reading the cohort manifest.

A manifest line names a pedigree, its size, its number of affected members and
its five files.  A line is valid when all eight fields are present and both
counts are integers written in digits (``3.0`` counts).  Valid lines get a
1-based load ordinal; invalid lines go to a side output with the reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinvar.functions.convert import to_long
from kinvar.operators.ordinal import dense_ordinal
from kinvar.schema import FILE_KINDS, MANIFEST_FILE_COLUMNS

# Counts written in digits, optionally with a zero fraction.
COUNT_PATTERN = r"^[0-9]+(\.0*)?$"

MANIFEST_COLUMNS = (
    "manifest_ord", "manifest_line", "pid", "n_all", "n_affected", "pedigree_file",
    "gado_file", "gene_file", "variant_file", "comphet_file", "received_at",
)


def rejection_reason() -> Column:
    """Why a manifest line is invalid, or NULL when it is valid."""
    missing = [
        F.when(F.col(c).isNull(), F.lit(c))
        for c in ("pedigree", "n_all_samples", "n_affected_samples") + MANIFEST_FILE_COLUMNS
    ]
    missing_list = F.concat_ws(",", *missing)
    return (
        F.when(missing_list != "", F.concat(F.lit("missing: "), missing_list))
        .when(~F.col("n_all_samples").rlike(COUNT_PATTERN), F.lit("n_all_samples is not a count"))
        .when(~F.col("n_affected_samples").rlike(COUNT_PATTERN),
              F.lit("n_affected_samples is not a count"))
    )


@dataclass(frozen=True)
class ManifestScan:
    valid: DataFrame
    rejected: DataFrame


def scan_manifest(manifest: DataFrame, with_ordinal: bool = True) -> ManifestScan:
    """Split the manifest into typed valid lines and rejected lines with a reason."""
    flagged = manifest.withColumn("reason", rejection_reason())
    valid = flagged.where(F.col("reason").isNull()).select(
        "manifest_line",
        F.col("pedigree").alias("pid"),
        to_long("n_all_samples").alias("n_all"),
        to_long("n_affected_samples").alias("n_affected"),
        *MANIFEST_FILE_COLUMNS,
        "received_at",
    )
    if with_ordinal:
        valid = dense_ordinal(valid, "manifest_line", "manifest_ord").select(*MANIFEST_COLUMNS)
    rejected = flagged.where(F.col("reason").isNotNull())
    return ManifestScan(valid=valid, rejected=rejected)


def valid_manifest(manifest: DataFrame) -> DataFrame:
    """Valid manifest lines without the ordinal (load order is ``manifest_line``)."""
    return scan_manifest(manifest, with_ordinal=False).valid


def manifest_files(valid: DataFrame, kind: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per valid line: ``manifest_line``, ``pid``, ``tot_aff`` and the file of one kind as ``source_file``."""
    column, _ = FILE_KINDS[kind]
    return valid.select(
        "manifest_line",
        "pid",
        F.col("n_affected").alias("tot_aff"),
        F.col(column).alias("source_file"),
        *extra,
    )


def all_manifest_files(valid: DataFrame) -> DataFrame:
    """Per valid line and file kind: ``manifest_line``, ``pid``, ``file_kind``, ``source_file``."""
    stacked = F.inline(F.array(*[
        F.struct(F.lit(kind).alias("file_kind"), F.col(column).alias("source_file"))
        for kind, (column, _) in FILE_KINDS.items()
    ]))
    return valid.select("manifest_line", "pid", stacked)
