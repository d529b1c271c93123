"""The analysis script over a wide store: rare subsets, eleven reports and their exports.

``analysis_reports`` materialises ``rare_vars`` (all 64 fields) and
``comphet_rare`` next to the store, computes every report from those, keeps a
typed copy of each report (versioned, for incremental refresh) and exports each
as one ordered TSV file.

``refresh_reports`` handles a store that gained pedigrees or rows: every report
row belongs to one pedigree and depends only on that pedigree's records, pairs,
phenotype rows and family row.  Row counts and content sums per pedigree, recorded
with each report version, show which pedigrees changed; only their rows are
recomputed, the other rows are carried over, and the result is written as the next
version.  If nothing changed, nothing is written.
"""

from __future__ import annotations

import os
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinvar.plans import analyses as A
from kinvar.session import scratch_path
from kinvar.sources.store import read_table, run_concurrently, stored_table, write_tsv

RARE_VARS = "rare_vars"
COMPHET_RARE = "comphet_rare"
PAIR_MEMBERS = "pair_members"
BASIS = "basis"

# Report name -> (kind, analysis); single-variant reports take the rare records,
# pair reports the pair selection.
REPORTS: dict[str, tuple[str, Callable]] = {
    "splice_recessive_vars": ("single", A.rare_vars_splice),
    "splice_dnm_vars": ("single", A.rare_vars_splice_dnm),
    "splice_comphet_vars": ("pairs", A.comphet_splice_coding_anno),
    "exonicSV_recessive_vars": ("single", A.rare_exonic_sv),
    "exonicSV_dnm_vars": ("single", A.rare_exonic_sv_dnm),
    "exonicSV_comphet_vars": ("pairs", A.comphet_exonic_sv_coding_anno),
    "exonicSV_both_comphet_vars": ("pairs", A.comphet_2exonic_sv_anno),
    "regSV_recessive_vars": ("single", A.rare_vars_reg_sv),
    "regSV_dnm_vars": ("single", A.rare_vars_reg_sv_dnm),
    "regSV_comphet_vars": ("pairs", A.comphet_reg_sv_coding_anno),
    "dnm_DDD_genes": ("single", A.dnm_ddd_genes),
}

# Sort keys of each report: single-variant reports rank by pedigree and gene score,
# pair reports also by pair id so a pair's members stay adjacent.
_PAIR_ORDER = ("var_dbID",)


def _order(name: str) -> tuple[str, ...]:
    return _PAIR_ORDER if REPORTS[name][0] == "pairs" else ()


def compute_reports(t: A.WideTables, rare: DataFrame, pairs_rare: DataFrame,
                    sel: A.PairSelection | None = None) -> dict[str, DataFrame]:
    """Every report as a lazy DataFrame over the given tables."""
    sel = sel or A.PairSelection(pairs_rare, rare)
    out = {}
    for name, (kind, fn) in REPORTS.items():
        out[name] = fn(t, rare) if kind == "single" else fn(t, sel)
    return out


def candidate_summary(reports: dict[str, DataFrame]) -> DataFrame:
    """Per pedigree and report: the number of report rows, for triage of families with candidates."""
    stacked = None
    for name, df in reports.items():
        # Counted before the union, where the optimizer sees that the report's order is not needed.
        one = df.groupBy("pid").agg(F.count(F.lit(1)).alias("n_rows")).select("pid", F.lit(name).alias("report"), "n_rows")
        stacked = one if stacked is None else stacked.unionByName(one)
    return stacked


# Which inheritance model each report stands for, as bits.
MODELS = {"n_recessive": 1, "n_denovo": 2, "n_comphet": 4}
REPORT_MODELS = {
    "splice_recessive_vars": 1, "exonicSV_recessive_vars": 1, "regSV_recessive_vars": 1,
    "splice_dnm_vars": 2, "exonicSV_dnm_vars": 2, "regSV_dnm_vars": 2, "dnm_DDD_genes": 2,
    "splice_comphet_vars": 4, "exonicSV_comphet_vars": 4, "exonicSV_both_comphet_vars": 4, "regSV_comphet_vars": 4,
}


def recurrent_candidate_genes(reports: dict[str, DataFrame], genes: DataFrame) -> DataFrame:
    """Genes by how many pedigrees have a candidate in them, in all and under each inheritance model.

    Each pedigree and gene first gets one set of models from all reports, so that a pedigree
    counts once however many rows it has.  ``gene_rank`` is 1 plus the number of genes that more
    pedigrees share.
    """
    found = [rows.select("pid", "gene", F.lit(REPORT_MODELS[name]).alias("model")).distinct()
             for name, rows in reports.items()]
    pedigrees = reduce(DataFrame.union, found).groupBy("gene", "pid").agg(F.bit_or("model").alias("models"))
    counts = pedigrees.groupBy("gene").agg(
        F.count(F.lit(1)).alias("n_pedigrees"),
        *[F.count_if(F.col("models").bitwiseAND(bit) > 0).alias(name) for name, bit in MODELS.items()])
    # One row for each number of pedigrees, far fewer than genes.
    sizes = counts.groupBy("n_pedigrees").agg(F.count(F.lit(1)).alias("n_genes"))
    above = Window.orderBy(F.desc("n_pedigrees")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sizes.select("n_pedigrees", (F.coalesce(F.sum("n_genes").over(above), F.lit(0)) + 1).alias("gene_rank"))
    return counts.join(ranks, "n_pedigrees").join(genes.select("gene", "pLI_gnomad"), "gene", "left").select(
        "gene", "gene_rank", "n_pedigrees", *MODELS, "pLI_gnomad")


def stored_candidates(t: A.WideTables, folder: str) -> tuple[DataFrame, DataFrame, A.PairSelection]:
    """The rare records, the rare pairs and their flagged members, each written once for all reports.

    The rare records keep the places that they have among all records, so the wide rows are not moved.
    """
    rare = stored_table(A.rare_vars(t.vars), folder, RARE_VARS)
    pairs_rare = stored_table(A.comphet_rare(t.comphet, rare), folder, COMPHET_RARE, ("pid", "gene"))
    members = stored_table(A.PairSelection(pairs_rare, rare).members, folder, PAIR_MEMBERS, ("pid", "gene"))
    return rare, pairs_rare, A.PairSelection.from_members(members)


def pedigree_basis(t: A.WideTables) -> DataFrame:
    """Per pedigree: row counts and content sums of the tables its report rows depend on.

    A content sum adds up a hash of each row, so the order of rows does not matter.
    """
    def described(df: DataFrame, name: str) -> DataFrame:
        fields = [F.col(f"`{c}`") for c in df.columns]
        # The hash passes over NULLs; the flags tell which fields they are in.
        row_hash = F.xxhash64(*fields, F.array(*[field.isNull() for field in fields]))
        return df.groupBy("pid").agg(F.count(F.lit(1)).alias(f"n_{name}"),
                                     F.sum(row_hash.cast("decimal(20,0)")).alias(f"sum_{name}"))

    return (
        described(t.family, "family")
        .join(described(t.vars, "vars"), "pid", "full")
        .join(described(t.comphet, "comphet"), "pid", "full")
        .join(described(t.genes_hpo, "genes_hpo"), "pid", "full")
        .na.fill(0)
    )


def _version_path(reports_dir: str, name: str, version: int) -> str:
    return os.path.join(reports_dir, name, f"version={version}")


def latest_version(spark: SparkSession, reports_dir: str) -> int | None:
    """Highest version recorded for the basis table, or None when there is none."""
    basis = read_table(spark, reports_dir, BASIS, required=False)
    if basis is None:
        return None
    row = basis.agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def read_report(spark: SparkSession, reports_dir: str, name: str, version: int) -> DataFrame:
    return spark.read.parquet(_version_path(reports_dir, name, version))


def _export(df: DataFrame, name: str, export_dir: str) -> None:
    write_tsv(df, os.path.join(export_dir, f"{name}.tsv"), A.rank_order(*_order(name)))


def _write_version(spark: SparkSession, reports: dict[str, DataFrame], basis: DataFrame,
                   reports_dir: str, export_dir: str, version: int, workers: int = 4) -> DataFrame:
    def write_one(name: str, df: DataFrame) -> None:
        path = _version_path(reports_dir, name, version)
        df.write.mode("overwrite").parquet(path)
        _export(spark.read.parquet(path), name, export_dir)

    run_concurrently({name: (lambda n=name, d=df: write_one(n, d)) for name, df in reports.items()}, workers)
    basis.write.mode("overwrite").parquet(_version_path(reports_dir, BASIS, version))
    return _version_counts(spark, reports_dir, version)


def _version_counts(spark: SparkSession, reports_dir: str, version: int) -> DataFrame:
    counts = None
    for name in REPORTS:
        stored = spark.read.parquet(_version_path(reports_dir, name, version))
        one = stored.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def analysis_reports(spark: SparkSession, store: str, reports_dir: str, export_dir: str) -> DataFrame:
    """Run the whole analysis over a wide store; returns ``report, row_count``."""
    t = A.WideTables.from_store(spark, store)
    reports = compute_reports(t, *stored_candidates(t, reports_dir))
    version = (latest_version(spark, reports_dir) or 0) + 1
    return _write_version(spark, reports, pedigree_basis(t), reports_dir, export_dir, version)


def changed_pedigrees(old_basis: DataFrame, new_basis: DataFrame) -> DataFrame:
    """Pedigrees whose rows differ between two bases (new and removed ones included)."""
    cols = [c for c in new_basis.columns if c != "pid"]
    old = old_basis.select("pid", *[F.col(c).alias(f"old_{c}") for c in cols])
    joined = new_basis.join(old, "pid", "full")
    differs = None
    for c in cols:
        d = ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
        differs = d if differs is None else differs | d
    return joined.where(differs).select("pid")


def refresh_reports(spark: SparkSession, store: str, reports_dir: str, export_dir: str) -> DataFrame:
    """Recompute reports only for pedigrees whose rows changed since the latest version.

    The stored rare subsets are brought up to date too.  Without a change nothing is written
    and the latest version's counts are returned.
    """
    version = latest_version(spark, reports_dir)
    if version is None:
        return analysis_reports(spark, store, reports_dir, export_dir)
    t = A.WideTables.from_store(spark, store)
    work = scratch_path(spark, "refresh-basis")
    new_basis = stored_table(pedigree_basis(t), work, BASIS)
    old_basis = read_report(spark, reports_dir, BASIS, version)
    changed = stored_table(changed_pedigrees(old_basis, new_basis), work, "changed")
    if changed.isEmpty():
        return _version_counts(spark, reports_dir, version)

    def only_changed(df: DataFrame) -> DataFrame:
        return df.join(changed, "pid", "left_semi")

    rare, pairs_rare, sel = stored_candidates(t, reports_dir)
    recomputed = compute_reports(t, only_changed(rare), only_changed(pairs_rare),
                                 A.PairSelection.from_members(only_changed(sel.members)))
    merged = {}
    for name, fresh in recomputed.items():
        kept = read_report(spark, reports_dir, name, version).join(changed, "pid", "left_anti")
        merged[name] = kept.unionByName(fresh)
    return _write_version(spark, merged, new_basis, reports_dir, export_dir, version + 1)
