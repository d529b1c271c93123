"""Cohort loaders: build a layout's tables and write them to a store.

Three layouts hold the same cohort:

* wide - one row per pedigree and record with all 64 fields (the layout the
  analyses read), plus family, samples, genes, genes_hpo, comphet and genos;
* split - wide, with the 43 site-level fields moved to ``vars_scores``;
* normalized - one row per site, per-record consequences, per-pedigree
  segregation counts and pair members keyed by site.

A load validates the manifest (rejected lines go to ``rejected_manifest_lines``),
skips comment lines, quarantines short lines (``quarantined_lines``) and reports
per-file line counts (``load_counts``).  Tables are written with ``overwrite``, so
a rerun replaces them; every table's content is fixed by load order, so row
counts do not depend on partitioning.

The variant lines are by far the largest input and most tables come from them.  A
load reads them once, into a scratch copy that notes how many fields each line has, and
each table then reads only the columns it needs from that copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from kinvar import schema
from kinvar.plans import checks, tables
from kinvar.sources.cohort import Cohort
from kinvar.session import compiled_wide_rows, scratch_path
from kinvar.sources.lines import PACKED, PRESENT, LineTables, packed_fields, present_or_counted, unpacked
from kinvar.sources.manifest import scan_manifest
from kinvar.sources.store import (
    COMPRESSION, put_in_force, remove_folder, row_counts, table_path, tables_folder, write_table, write_tables,
)
from kinvar.sources.tsv import missing_files, read_intake

WIDE = "wide"
SPLIT = "split"
NORMALIZED = "normalized"

REJECTED_MANIFEST = "rejected_manifest_lines"
QUARANTINE = "quarantined_lines"
LOAD_COUNTS = "load_counts"
UNKNOWN_PAIR_MEMBERS = "unknown_pair_members"
MISSING_FILES = "missing_files"


def wide_tables(cohort: Cohort, with_genos: bool = True) -> dict[str, DataFrame]:
    """The seven wide tables."""
    out = {
        "family": tables.family(cohort),
        "samples": tables.samples(cohort),
        "genes": tables.genes(cohort),
        "genes_hpo": tables.genes_hpo(cohort),
        "vars": tables.vars_clustered(cohort),
        "comphet": tables.comphet(cohort),
    }
    if with_genos:
        out["genos"] = tables.genos(cohort)
    return out


def split_tables(cohort: Cohort, with_genos: bool = True) -> dict[str, DataFrame]:
    out = {
        "family": tables.family(cohort),
        "samples": tables.samples(cohort),
        "genes": tables.genes(cohort),
        "genes_hpo": tables.genes_hpo(cohort),
        "vars": tables.vars_split_clustered(cohort),
        "vars_scores": tables.vars_scores(cohort),
        "comphet": tables.comphet(cohort),
    }
    if with_genos:
        out["genos"] = tables.genos(cohort)
    return out


def normalized_tables(cohort: Cohort, with_genos: bool = True) -> dict[str, DataFrame]:
    return {
        "family": tables.family(cohort),
        "samples": tables.samples(cohort),
        "genes": tables.genes(cohort),
        "genes_hpo": tables.genes_hpo(cohort),
        "vars": tables.sites(cohort),
        "consequence": tables.consequence(cohort),
        "segregation": tables.segregation(cohort),
        "comphet": tables.comphet_members(cohort),
    }


LAYOUTS: dict[str, Callable[[Cohort, bool], dict[str, DataFrame]]] = {
    WIDE: wide_tables,
    SPLIT: split_tables,
    NORMALIZED: normalized_tables,
}

# Every table that one of the layouts has.
TABLES = ("family", "samples", "genes", "genes_hpo", "vars", "vars_scores", "consequence", "segregation",
          "comphet", "genos")

# Clustering per layout where it differs from the shared defaults.
_CLUSTER_OVERRIDES = {
    (SPLIT, "vars"): ("pid", "gene"),
    (NORMALIZED, "vars"): ("var_dbID",),
    (NORMALIZED, "comphet"): ("gene", "var_dbID"),
}


# Tables whose rows are built in their final place and order.
_PLACED = {(WIDE, "vars"), (SPLIT, "vars")}


def columns_to_cluster(layout: str, name: str) -> tuple[str, ...]:
    """What is left to cluster a freshly built table by."""
    return () if (layout, name) in _PLACED else cluster_columns(layout, name)


def cluster_columns(layout: str, name: str) -> tuple[str, ...]:
    return _CLUSTER_OVERRIDES.get((layout, name), schema.CLUSTER_COLUMNS.get(name, ()))


def side_outputs(lines: LineTables, layout: str) -> dict[str, DataFrame]:
    """Rejected manifest lines, quarantined short lines, per-file line counts (and unknown pair members)."""
    out = {
        REJECTED_MANIFEST: scan_manifest(lines.manifest, with_ordinal=False).rejected,
        QUARANTINE: checks.quarantine_short_lines_of(lines),
        LOAD_COUNTS: checks.load_counts(lines),
    }
    if layout == NORMALIZED:
        out[UNKNOWN_PAIR_MEMBERS] = tables.unknown_pair_members(Cohort(lines))
    return out


# Fields that the keys of records and sites are made of.
_KEY_FIELDS = ("rec_id", "chr", "start", "ref", "alt")


@contextmanager
def sorted_variants(lines: LineTables) -> Iterator[LineTables]:
    """``lines`` with a scratch copy of the variant lines that valid manifest lines name.

    The copy tells how many fields each line has, and is removed at the end.  It keeps the fields of a
    line packed in one value, besides those that keys are made of; the others are taken out where a table
    needs them, and are NULL in short lines.  Its values are written plainly: most differ, and looking for
    repeats takes long.
    """
    spark = lines.manifest.sparkSession
    named = Cohort(lines).files("vars").select("source_file").distinct()
    others = [c for c in lines.vars.columns if c not in schema.VARIANT_FIELD_NAMES or c in _KEY_FIELDS]
    # An inner join takes the packed lines; Spark would move a semi-join before the packing.
    counted = lines.vars.select(
        *others, present_or_counted(lines.vars).alias(PRESENT), packed_fields().alias(PACKED)).join(named, "source_file")
    folder = scratch_path(spark, "variant-lines")
    path = table_path(folder, "lines")
    try:
        with compiled_wide_rows(spark):
            counted.write.option("parquet.enable.dictionary", False).parquet(path, compression=COMPRESSION)
            yield lines.with_variants(unpacked(spark.read.schema(counted.schema).parquet(path), counted.columns))
    finally:
        remove_folder(spark, folder)


def load(spark: SparkSession, lines: LineTables, store: str, layout: str = WIDE,
         with_genos: bool = True, workers: int = 4) -> DataFrame:
    """Build and write one layout under ``store``; returns ``table_name, row_count``.

    Tables are independent, so up to ``workers`` of them are written at once.
    """
    with sorted_variants(lines) as ready:
        built = LAYOUTS[layout](Cohort(ready), with_genos)
        outputs = {name: (df, columns_to_cluster(layout, name)) for name, df in built.items()}
        outputs.update({name: (df, ()) for name, df in side_outputs(ready, layout).items()})
        write_tables({name: df for name, (df, _) in outputs.items()}, store,
                     lambda name: outputs[name][1], workers)
    if tables_folder(spark, store) != store:
        put_in_force(spark, store, store)
    return row_counts(spark, store, list(built))


def load_intake(spark: SparkSession, folder: str, store: str, layout: str = WIDE) -> DataFrame:
    """Load a folder of manifests and tab-separated files; files named but absent go to ``missing_files``.

    The texts are split into fields once, into a scratch copy that all tables read.
    """
    read = read_intake(spark, folder)
    tables_of = {"manifest": schema.MANIFEST_TABLE, "headers": schema.HEADER_TABLE,
                 **{kind: table for kind, (_, table) in schema.FILE_KINDS.items()}}
    path = scratch_path(spark, "line-tables")
    write_tables({f"{table}.parquet": read.of_kind(kind) for kind, table in tables_of.items()}, path, lambda name: ())
    try:
        lines = LineTables.read_parquet(spark, path)
        write_table(missing_files(spark, folder, lines), store, MISSING_FILES)
        return load(spark, lines, store, layout)
    finally:
        remove_folder(spark, path)
