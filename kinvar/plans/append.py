"""Adding newly received pedigrees to an existing wide store.

The new manifest lines are loaded with the same rules as a full load, then each
table receives only rows whose key is not stored yet; stored rows never change.
Keys compare NULL-safely.  Each table is its own append job, and the key check
runs again on a rerun, so a job stopped after some tables resumes without
duplicates.

The stored side can be far larger than the new rows, so the stored keys are first
narrowed to those that collide with a new key (a left-semi join whose small side,
the new keys, adaptive execution can broadcast), and only then are the new rows
anti-joined against that narrow set; the stored table is scanned for its key
columns but never shuffled whole.  Without a collision the new rows are copied as
they were built, in place and order.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinvar import schema
from kinvar.plans.layouts import (
    LOAD_COUNTS, QUARANTINE, REJECTED_MANIFEST, cluster_columns, columns_to_cluster, sorted_variants, wide_tables, WIDE,
)
from kinvar.plans import checks
from kinvar.session import scratch_path
from kinvar.sources.cohort import Cohort
from kinvar.sources.lines import LineTables
from kinvar.sources.manifest import scan_manifest
from kinvar.sources.store import read_table, row_counts, stored_table, tables_folder, write_table


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def new_key_rows(fresh: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``fresh`` whose key is absent from ``stored`` (NULL key parts equal)."""
    return _without_keys(fresh, _colliding_keys(fresh, stored, keys), keys)


def _colliding_keys(fresh: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    fresh_keys = fresh.select(*keys).distinct()
    stored_keys = stored.select(*keys)
    return stored_keys.join(fresh_keys, _null_safe_on(stored_keys, fresh_keys, keys), "left_semi")


def _without_keys(fresh: DataFrame, colliding: DataFrame, keys: Sequence[str]) -> DataFrame:
    return fresh.join(colliding, _null_safe_on(fresh, colliding, keys), "left_anti")


def received_since(manifest: DataFrame, cutoff) -> DataFrame:
    """Manifest lines received at or after ``cutoff`` (a timestamp or a Column)."""
    return manifest.where(F.col("received_at") >= cutoff)


def append_new_families(spark: SparkSession, lines: LineTables, store: str, cutoff,
                        with_genos: bool = True) -> DataFrame:
    """Load manifest lines received at or after ``cutoff`` into ``store``, new keys only.

    Returns ``table_name, row_count`` of the tables after the job.
    """
    store, work = tables_folder(spark, store), scratch_path(spark, "append")
    with sorted_variants(lines.with_manifest(received_since(lines.manifest, cutoff))) as new_lines:
        built = wide_tables(Cohort(new_lines), with_genos)
        for name, fresh in built.items():
            stored = read_table(spark, store, name, required=False)
            if stored is None:
                write_table(fresh, store, name, columns_to_cluster(WIDE, name))
                continue
            # The new rows are used twice, to narrow the stored keys and to be appended.
            fresh, keys = stored_table(fresh, work, name, columns_to_cluster(WIDE, name)), schema.WIDE_KEYS[name]
            colliding = stored_table(_colliding_keys(fresh, stored, keys), work, f"{name}-colliding")
            if colliding.isEmpty():
                write_table(fresh, store, name, mode="append")
            else:
                write_table(_without_keys(fresh, colliding, keys), store, name, cluster_columns(WIDE, name), mode="append")
        append_side_outputs(new_lines, store)
    return row_counts(spark, store, list(built))


def append_side_outputs(new_lines: LineTables, store: str) -> None:
    """Add the new lines' rejections, quarantined lines and line counts, skipping rows already there."""
    spark = new_lines.manifest.sparkSession
    outputs = {
        REJECTED_MANIFEST: (scan_manifest(new_lines.manifest, with_ordinal=False).rejected, ("manifest_line",)),
        QUARANTINE: (checks.quarantine_short_lines_of(new_lines), ("source_file", "line_no")),
        LOAD_COUNTS: (checks.load_counts(new_lines), ("manifest_line", "file_kind")),
    }
    for name, (df, keys) in outputs.items():
        stored = read_table(spark, store, name, required=False)
        if stored is None:
            write_table(df, store, name)
        else:
            write_table(new_key_rows(df, stored, keys), store, name, mode="append")
