"""Physical plan shape: equi-joins only, map-side dedup limits, pushed-down store lookups."""

from __future__ import annotations

import pytest

from kinvar import jobs
from kinvar.plans.analyses import lookup_pedigree_gene
from kinvar.sources.store import read_table

ANALYSES = [
    "rare_vars_splice", "rare_vars_splice_dnm", "rare_exonic_sv", "rare_exonic_sv_dnm",
    "rare_vars_reg_sv", "rare_vars_reg_sv_dnm", "dnm_ddd_genes", "group_specific_variants",
    "comphet_rare", "comphet_splice", "comphet_splice_coding", "comphet_2splice",
    "comphet_exonic_sv_coding", "comphet_2exonic_sv", "comphet_reg_sv_coding",
    "comphet_splice_coding_anno", "comphet_exonic_sv_coding_anno", "comphet_2exonic_sv_anno",
    "comphet_reg_sv_coding_anno", "report_genotypes", "table_segregation", "genotype_header_check",
    "segregation_recount", "comphet_phase_check", "recount_cohort_frequencies", "match_structural_variants",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("name", ANALYSES)
def test_no_nested_loop_cartesian_or_python(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_first_wins_limits_before_the_shuffle(spark, folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.table_genes(spark, folder))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") >= 2
    # The partial limit sits below the exchange: it appears after the first Exchange in the tree text.
    first_exchange = plan.index("Exchange")
    assert "WindowGroupLimit" in plan[first_exchange:]


def test_genotypes_are_shuffled_as_lines_not_as_one_row_per_sample(spark, folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.table_genos(spark, folder))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The tree text begins with the last step.
    after_unpivot = plan[:plan.index("Generate inline")]
    assert "Window" in after_unpivot and "Exchange hashpartitioning" not in after_unpivot


def test_lookup_pushes_pedigree_and_gene_into_the_scan(spark, folder, tmp_path):
    store = str(tmp_path / "store")
    jobs.load_wide(spark, folder, store).collect()
    records = read_table(spark, store, "vars")
    plan = _plan(lookup_pedigree_gene(records, "FAM0000003", "VHL"))
    assert "PushedFilters: [IsNotNull(pid), IsNotNull(gene), EqualTo(pid,FAM0000003), EqualTo(gene,VHL)]" in plan


def test_report_scan_prunes_columns(spark, folder, tmp_path):
    store = str(tmp_path / "store")
    jobs.load_wide(spark, folder, store).collect()
    records = read_table(spark, store, "vars")
    plan = _plan(lookup_pedigree_gene(records, "X", "Y").select("var_dbID"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<var_dbID:string,pid:string,gene:string>" in scan
