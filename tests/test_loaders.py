"""Loaders, stores, exports and append: reruns, partition counts, ordering, idempotence."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from kinvar import jobs
from kinvar.plans import analyses as A
from kinvar.plans import append, checks, layouts, reports
from kinvar.plans.append import append_new_families
from kinvar.sources.cohort import Cohort
from kinvar.sources.lines import LineTables
from kinvar.sources.store import read_table, write_table

from helpers import line_tables, manifest_row, rows_of, ts, variant_row


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def odd(data_root):
    return str(data_root / "odd")


def _counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_wide_load_writes_tables_equal_to_builders_and_reruns(spark, small, tmp_path):
    odd = small
    store = str(tmp_path / "store")
    first = _counts(jobs.load_wide(spark, odd, store))
    assert first["vars"] > 0
    assert set(first) == {"family", "samples", "genes", "genes_hpo", "vars", "comphet", "genos"}
    assert rows_of(read_table(spark, store, "comphet")) == rows_of(jobs.table_comphet(spark, odd))
    stored_vars = read_table(spark, store, "vars")
    assert len(stored_vars.columns) == 4 + 64
    assert rows_of(stored_vars.select(*jobs.table_vars_wide(spark, odd).columns)) == rows_of(
        jobs.table_vars_wide(spark, odd))
    second = _counts(jobs.load_wide(spark, odd, store))
    assert first == second
    for side in (layouts.REJECTED_MANIFEST, layouts.QUARANTINE, layouts.LOAD_COUNTS):
        assert read_table(spark, store, side) is not None


def test_row_counts_do_not_depend_on_partitioning(spark, odd):
    counts = []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            counts.append(rows_of(jobs.table_genos(spark, odd).groupBy("pid").count()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert counts[0] == counts[1]


def test_split_and_normalized_layouts(spark, small, tmp_path):
    split = _counts(jobs.load_split(spark, small, str(tmp_path / "split")))
    normalized = _counts(jobs.load_normalized(spark, small, str(tmp_path / "normalized")))
    assert split["vars_scores"] >= split["vars"]
    assert normalized["vars"] <= split["vars_scores"]
    assert set(normalized) == {"family", "samples", "genes", "genes_hpo", "vars", "consequence",
                               "segregation", "comphet"}
    stored = str(tmp_path / "normalized")
    assert rows_of(read_table(spark, stored, "segregation")) == rows_of(jobs.table_segregation(spark, small))
    assert rows_of(read_table(spark, stored, "comphet")) == rows_of(jobs.table_comphet_members(spark, small))
    assert rows_of(read_table(spark, str(tmp_path / "split"), "vars_scores")) == rows_of(
        jobs.table_vars_scores(spark, small))


def test_reports_are_exported_in_rank_order(spark, small, tmp_path):
    counts = {r["report"]: r["row_count"] for r in jobs.analysis_reports(spark, small, str(tmp_path)).collect()}
    assert len(counts) == 11
    with open(tmp_path / "exports" / "splice_recessive_vars.tsv") as fh:
        header = fh.readline().rstrip("\n").split("\t")
        body = [line.rstrip("\n").split("\t") for line in fh]
    assert header == list(A.SPLICE_RECESSIVE_COLUMNS)
    assert len(body) == counts["splice_recessive_vars"]
    keys = [(row[0], -float(row[2]) if row[2] else float("inf")) for row in body]
    assert keys == sorted(keys)


def test_append_twice_changes_nothing(spark, small, tmp_path):
    odd = small
    lines = LineTables.read_parquet(spark, odd)
    cutoff = lines.manifest.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    store = str(tmp_path / "store")
    layouts.load(spark, lines.with_manifest(lines.manifest.where(F.col("received_at") < cutoff)), store)
    before = rows_of(read_table(spark, store, "vars"))
    once = _counts(append_new_families(spark, lines, store, cutoff))
    twice = _counts(append_new_families(spark, lines, store, cutoff))
    full = _counts(jobs.load_wide(spark, odd, str(tmp_path / "full")))
    assert once == twice == full
    assert full["vars"] > len(before) > 0
    after = rows_of(read_table(spark, store, "vars"))
    assert set(before) <= set(after)


def test_refresh_writes_only_after_a_change(spark, small, tmp_path):
    store = str(tmp_path / "store")
    jobs.load_wide(spark, small, store).collect()
    first = {r["report"]: r["row_count"] for r in
             reports.analysis_reports(spark, store, str(tmp_path / "r"), str(tmp_path / "e")).collect()}
    again = {r["report"]: r["row_count"] for r in
             reports.refresh_reports(spark, store, str(tmp_path / "r"), str(tmp_path / "e")).collect()}
    assert first == again
    assert not os.path.exists(tmp_path / "r" / "splice_recessive_vars" / "version=2")

    # No record is rare any more, while all row counts stay the same.
    common = read_table(spark, store, "vars").withColumn("max_pop_af", F.lit(0.5))
    changed = str(tmp_path / "changed")
    write_table(common, changed, "vars")
    for name in ("family", "genes_hpo", "comphet"):
        write_table(read_table(spark, store, name), changed, name)
    after = reports.refresh_reports(spark, changed, str(tmp_path / "r"), str(tmp_path / "e")).collect()
    assert sum(first.values()) > 0 and {r["row_count"] for r in after} == {0}
    assert read_table(spark, str(tmp_path / "r"), reports.RARE_VARS).isEmpty()


def test_candidate_summary_adds_up_to_each_report(spark, small):
    summary = jobs.candidate_summary(spark, small)
    totals = {r["report"]: r["n"] for r in summary.groupBy("report").agg(F.sum("n_rows").alias("n")).collect()}
    assert totals.get("splice_recessive_vars", 0) == jobs.rare_vars_splice(spark, small).count()
    assert totals.get("regSV_comphet_vars", 0) == jobs.comphet_reg_sv_coding_anno(spark, small).count()


def test_loads_read_the_variant_lines_once(spark, small):
    lines = LineTables.read_parquet(spark, small)
    with layouts.sorted_variants(lines) as ready:
        folder = os.path.dirname(os.path.dirname(ready.vars.inputFiles()[0])).removeprefix("file://")
        built = {**layouts.wide_tables(Cohort(ready)), **layouts.side_outputs(ready, layouts.WIDE)}
        assert not [name for name, df in built.items() if any("variant_lines" in file for file in df.inputFiles())]
        assert os.path.exists(folder)
    assert not os.path.exists(folder)


@pytest.fixture()
def two_families(spark):
    """Made-up families received on two days, each with a record that its file repeats."""
    variants = [variant_row(f"/cohort/{pid}/{pid}.variant.tsv", line, rec_id=f"rec{line % 5}", gene=f"G{line % 3}")
                for pid in ("A", "B") for line in range(1, 8)]
    return line_tables(spark, [manifest_row(1, "A", day=1), manifest_row(2, "B", day=2)], variants=variants)


def test_short_lines_are_told_without_reading_their_fields(spark, two_families):
    with layouts.sorted_variants(two_families) as ready:
        plan = checks.quarantine_short_lines_of(ready)._jdf.queryExecution().executedPlan().toString()
    assert "n_present" in plan and "aa_change" not in plan


def test_records_move_between_tasks_as_one_text(spark, two_families):
    with layouts.sorted_variants(two_families) as ready:
        plan = layouts.wide_tables(Cohort(ready))["vars"]._jdf.queryExecution().optimizedPlan().toString()
    moved = plan[plan.index("RepartitionByExpression"):]
    assert "packed" in moved and "aa_change" not in moved


def test_fields_keep_tabs_and_blanks_in_a_load(spark, tmp_path):
    # Made-up fields: one holds tabs, the last one is empty; another line is short.
    path = "/cohort/A/A.variant.tsv"
    lines = line_tables(spark, [manifest_row(1, "A")], variants=[
        variant_row(path, 1, consequence="a\tb\t", UCNE=""), variant_row(path, 2, consequence="", UCNE="1"),
        variant_row(path, 3, gene=None)])
    layouts.load(spark, lines, str(tmp_path))
    stored = read_table(spark, str(tmp_path), "vars").select("rec_id", "consequence", "UCNE", "TopVariableGenes")
    assert rows_of(stored) == rows_of(spark.createDataFrame(
        [("rec1", "a\tb\t", None, 0), ("rec2", "", 1, 0)], stored.schema))
    short = read_table(spark, str(tmp_path), layouts.QUARANTINE).where("file_kind = 'vars'").collect()
    assert [(r["line_no"], r["n_present"]) for r in short] == [(3, 64)]


def test_rare_records_are_written_where_they_are(spark, small, tmp_path, monkeypatch):
    moved = {}
    write = reports.stored_table
    monkeypatch.setattr(reports, "stored_table", lambda df, store, name, by=(): moved.update({name: by}) or write(df, store, name, by))
    reports.stored_candidates(A.WideTables.from_lines(LineTables.read_parquet(spark, small)), str(tmp_path))
    assert moved[reports.RARE_VARS] == ()


@pytest.mark.parametrize("layout", [layouts.WIDE, layouts.SPLIT])
def test_records_move_between_tasks_once(spark, two_families, tmp_path, layout):
    built = layouts.LAYOUTS[layout](Cohort(two_families), True)["vars"]
    plan = built._jdf.queryExecution().executedPlan().toString()
    # The hash exchanges bring lines and manifest together.
    assert re.findall(r"Exchange (\w+)partitioning", plan) == ["range", "hash", "hash"]
    layouts.load(spark, two_families, str(tmp_path), layout)
    stored = [(r["pid"], r["gene"]) for r in read_table(spark, str(tmp_path), "vars").collect()]
    assert len(stored) == 10 and stored == sorted(stored)


def test_append_copies_new_records_as_they_were_built(spark, two_families, tmp_path, monkeypatch):
    store, whole, compared = str(tmp_path / "store"), str(tmp_path / "whole"), []
    layouts.load(spark, two_families.with_manifest(two_families.manifest.where("pedigree = 'A'")), store)
    layouts.load(spark, two_families, whole)
    without = append._without_keys
    monkeypatch.setattr(append, "_without_keys", lambda fresh, colliding, keys: compared.append(keys) or without(fresh, colliding, keys))
    append_new_families(spark, two_families, store, ts(2))
    assert ("var_dbID",) not in compared
    assert rows_of(read_table(spark, store, "vars")) == rows_of(read_table(spark, whole, "vars"))
