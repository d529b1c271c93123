"""Cohort statistics against plain versions, on small tables made up for the tests."""

from __future__ import annotations

import random
from math import comb

import pytest
from pyspark.sql import functions as F

from kinvar.plans import statistics as S
from kinvar.plans.layouts import WIDE, load
from kinvar.sources.cohort import Cohort
from kinvar.sources.lines import LineTables
from kinvar.sources.store import read_table

from helpers import line_tables, manifest_row, rows_of, variant_row

DRAW = random.Random(7)


def test_frequencies_of_odd_files(spark):
    def vars_file(pid):
        return f"/cohort/{pid}/{pid}.variant.tsv"

    # The second file names one sample twice; the third has no header line.
    headers = [(vars_file("P1"), ["GT_a", "GQ_a", "GT_b", "GQ_b"]), (vars_file("P2"), ["GT_a", "GT_a", "GT_c"])]
    variants = [
        variant_row(vars_file("P1"), 2, ["1"], start="10", cohort_af="0.5"),  # narrower than the header
        variant_row(vars_file("P1"), 3, ["1", "30", "2", "30"], start="10", cohort_af="0.1"),
        variant_row(vars_file("P1"), 4, ["0", "30", "0", "30"], start="10"),
        variant_row(vars_file("P1"), 5, ["1"], start="11"),
        variant_row(vars_file("P2"), 2, ["1", "2", "-1"], start="12"),
        variant_row(vars_file("P3"), 2, ["1"], start="13"),
    ]
    cohort = Cohort(line_tables(spark, [manifest_row(i, f"P{i}") for i in (1, 2, 3)], variants=variants, headers=headers))
    found = {r["var_uniqueID"]: tuple(r)[1:] for r in S.recount_cohort_frequencies(cohort).collect()}
    assert found == {
        "chr1_10_A_C": (1, 1, 0, 3 / 8, 0.5),
        "chr1_11_A_C": (0, 0, 2, 0.0, 0.01),
        "chr1_12_A_C": (1, 0, 1, pytest.approx(1 / 6), 0.01),
        "chr1_13_A_C": (0, 0, 0, 0.0, 0.01),
    }


def test_recounted_frequencies_decide_what_is_rare(spark, data_root, tmp_dir):
    lines = LineTables.read_parquet(spark, str(data_root / "sf0.001"))
    store, subsets = f"{tmp_dir}/store", f"{tmp_dir}/subsets"
    load(spark, lines, store, WIDE)
    tables = ("family", "samples", "genes", "genes_hpo", "comphet", "genos")
    before = {name: rows_of(read_table(spark, store, name)) for name in tables}
    records = {r["var_dbID"]: r.asDict() for r in read_table(spark, store, "vars").collect()}
    recount = {r["var_uniqueID"]: r for r in S.update_cohort_frequencies(spark, Cohort(lines), store, subsets).collect()}
    assert {name: rows_of(read_table(spark, store, name)) for name in tables} == before
    for record in records.values():
        counted = recount[record["var_uniqueID"]]
        record.update(cohort_af=counted["af"], cohort_het=counted["n_het"], cohort_hom=counted["n_hom"])
    assert {r["var_dbID"]: r.asDict() for r in read_table(spark, store, "vars").collect()} == records
    rare = {key for key, r in records.items()
            if None not in (r["max_pop_af"], r["cohort_af"]) and r["max_pop_af"] < 0.01 and r["cohort_af"] < 0.05}
    assert {r["var_dbID"] for r in read_table(spark, subsets, "rare_vars").collect()} == rare


def test_structural_variants_match_as_all_pairs_do(spark):
    spans = [(start, start + DRAW.choice([0, 1, 2, 3, 7, 8, 15, 16, 40, 63, 64, 130]))
             for start in (DRAW.randint(0, 150) for _ in range(150))]
    rows = [(DRAW.choice(["chr1", "chr2"]), *span, DRAW.choice(["DEL", "DUP"]), f"P{DRAW.randint(1, 12)}") for span in spans]
    odd = [("chr1", 9, 5, "DEL", "P1"), ("chr1", None, 5, "DEL", "P1"), (None, 1, 5, "DEL", "P1"), ("chr1", 1, 5, "SNV", "P1")]
    schema = "chr string, start long, end long, var_type string, pid string"
    family = spark.createDataFrame([(f"P{i}", ) for i in range(1, 21)], "pid string")
    found = S.match_structural_variants(spark.createDataFrame(rows + rows[:5] + odd, schema), family).collect()

    def matches(a, b):
        shared = min(a[2], b[2]) - max(a[1], b[1]) + 1
        return (a[0], a[3]) == (b[0], b[3]) and all(2 * shared >= v[2] - v[1] + 1 for v in (a, b))

    expected = {}
    for one in {row[:4] for row in rows}:
        matching = {row[4] for row in rows if matches(one, row)}
        expected[one] = (len({row[4] for row in rows if row[:4] == one}), len(matching), len(matching) / 20)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("members", [0, 5, 20])
def test_burden_is_the_share_of_all_draws(spark, members):
    family = spark.createDataFrame([(f"{'vHl' if i < members else 'P'}{i}", ) for i in range(20)], "pid string")
    pids = [r["pid"] for r in family.collect()]
    carriers = {f"G{i}": DRAW.sample(pids, DRAW.randint(1, 20)) for i in range(12)} | {"all": pids, "group": pids[:5], None: pids[4:6]}
    rows = [(pid, gene) for gene, found in carriers.items() for pid in found for _ in range(2)]
    found = {r["gene"]: r for r in S.study_group_gene_burden(spark.createDataFrame(rows, "pid string, gene string"), family).collect()}
    p_values = {}
    for gene, pedigrees in carriers.items():
        n, k = len(pedigrees), sum("vHl" in pid for pid in pedigrees)
        p_values[gene] = sum(comb(members, i) * comb(20 - members, n - i) for i in range(k, min(members, n) + 1)) / comb(20, n)
        assert (found[gene]["n_group"], found[gene]["n_others"]) == (k, n - k)
        assert found[gene]["p_value"] == pytest.approx(p_values[gene])
    for gene, p in p_values.items():
        q = min(other * len(p_values) / sum(one <= other + 1e-12 for one in p_values.values()) for other in p_values.values() if other >= p - 1e-12)
        assert found[gene]["q_value"] == pytest.approx(min(1.0, q))


def test_tail_of_a_large_cohort_does_not_vanish():
    assert S._upper_tail(10_000, 200_000, 100_000, 1_000_000) == pytest.approx(1.0)
    assert 0.4 < S._upper_tail(20_000, 200_000, 100_000, 1_000_000) < 0.6


def test_empty_cohort_has_no_statistics(spark):
    cohort = Cohort(line_tables(spark))
    assert S.recount_cohort_frequencies(cohort).isEmpty()
    family = spark.createDataFrame([], "pid string")
    assert S.study_group_gene_burden(family.withColumn("gene", F.lit("G")), family).isEmpty()
