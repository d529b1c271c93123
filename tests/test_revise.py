"""Corrections and withdrawals leave a store as if only the lines in force had ever been loaded."""

from __future__ import annotations

import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from kinvar import jobs
from kinvar.plans.layouts import WIDE, load
from kinvar.plans.stored import open_store
from kinvar.sources.lines import LineTables
from kinvar.sources.manifest import valid_manifest
from kinvar.sources.store import read_table

from helpers import rows_of


@pytest.fixture(scope="module")
def lines(spark, data_root):
    """The small cohort, of which two pedigrees are submitted again: one with the files of another pedigree."""
    read = LineTables.read_parquet(spark, str(data_root / "sf0.001"))
    valid = valid_manifest(read.manifest).select("manifest_line", "pid").orderBy("manifest_line").collect()
    first, second = valid[0], next(r for r in valid if r["pid"] != valid[0]["pid"])
    again = read.manifest.where(F.col("manifest_line").isin(first[0], second[0]))
    corrected = again.withColumns({
        "pedigree": F.when(F.col("manifest_line") == first[0], second[1]).otherwise(F.col("pedigree")),
        "n_affected_samples": F.lit("7"), "manifest_line": F.col("manifest_line") + 10_000})
    invalid = again.limit(1).withColumns({"n_all_samples": F.lit("many"), "manifest_line": F.lit(30_000).cast("long")})
    return read.with_manifest(read.manifest.unionByName(corrected).unionByName(invalid))


@pytest.fixture()
def store(spark, lines, tmp_dir):
    load(spark, lines, f"{tmp_dir}/store", WIDE)
    return f"{tmp_dir}/store"


def test_store_answers_questions_and_analyses(spark, lines, store, data_root):
    session = open_store(spark, store)
    assert session.table("rare_vars").count() == jobs.rare_vars(spark, store).count() > 0
    assert session.sql("SELECT count(*) FROM comphet_rare JOIN family USING (pid)").first()[0] == jobs.comphet_rare(spark, store).count()
    load(spark, LineTables.read_parquet(spark, str(data_root / "sf0.001")), store, WIDE)
    for name in ("rare_vars_splice", "comphet_splice_coding_anno", "report_genotypes"):
        job = getattr(jobs, name)
        assert rows_of(job(spark, store)) == rows_of(job(spark, str(data_root / "sf0.001")))


REPORTS = {
    "n_recessive": ("rare_vars_splice", "rare_exonic_sv", "rare_vars_reg_sv"),
    "n_denovo": ("rare_vars_splice_dnm", "rare_exonic_sv_dnm", "rare_vars_reg_sv_dnm", "dnm_ddd_genes"),
    "n_comphet": ("comphet_splice_coding_anno", "comphet_exonic_sv_coding_anno", "comphet_2exonic_sv_anno", "comphet_reg_sv_coding_anno"),
}
