"""Pairs found from genotypes and Mendelian errors, on a cohort made up for the tests."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, product

import pytest

from kinvar.plans import tables
from kinvar.plans.checks import segregation_recount
from kinvar.plans.trios import discover_comphet, trio_mendelian_errors
from kinvar.sources.cohort import Cohort

from helpers import line_tables, manifest_row, variant_row

CALLS = ["-1", "0", "1", "2"]
FAMILY = [("child", "father", "mother", "2"), ("father", "0", "0", "1"), ("mother", "0", "0", "1"),
          ("sister", "father", "mother", "2"), ("lonely", "father", "0", "2"), ("absent", "father", "mother", "2")]
# The same sample names serve in both pedigrees, and the second lists its GQ columns in another order.
HEADERS = {"P1": ["GT_child", "GT_father", "GT_mother", "GT_sister", "GQ_child", "GQ_father", "GQ_mother", "GQ_sister"],
           "P2": ["GT_mother", "GQ_child", "GT_child", "GQ_mother", "GT_father", "GQ_father"]}


def path(pid: str, kind: str) -> str:
    return f"/cohort/{pid}/{pid}.{kind}.tsv"


def genotypes(pid: str, calls: dict) -> list[str]:
    return [calls[name[3:]] if name.startswith("GT_") else str(20 + i) for i, name in enumerate(HEADERS[pid])]


@pytest.fixture(scope="module")
def family_calls():
    """Every combination of calls once a pedigree, the sister like the child."""
    combined = [dict(zip(("child", "father", "mother"), calls, strict=True)) for calls in product(CALLS, repeat=3)]
    return [{**calls, "sister": calls["child"]} for calls in combined]


@pytest.fixture(scope="module")
def cohort(spark, family_calls):
    variants = []
    for pid in HEADERS:
        lines = [variant_row(path(pid, "variant"), i, genotypes(pid, calls), gene=f"G{i % 2}", start=str(100 + i))
                 for i, calls in enumerate(family_calls, 2)]
        lines += [
            variant_row(path(pid, "variant"), 100, genotypes(pid, family_calls[21]), start="102"),  # a known site again
            variant_row(path(pid, "variant"), 101, ["1"], start="900"),  # narrower than the header
            variant_row(path(pid, "variant"), 102, genotypes(pid, family_calls[21]), start="901", chr="chrX"),
            variant_row(path(pid, "variant"), 103, genotypes(pid, family_calls[21]), start="902", max_pop_af="0.2")]
        variants += lines
    ped = [(path(pid, "pedigree"), i, pid, *person[:3], "1", person[3])
           for pid in HEADERS for i, person in enumerate([*FAMILY, ("child", "0", "0", "1")], 1)]
    lines = line_tables(spark, [manifest_row(1, "P1"), manifest_row(2, "P2"), manifest_row(3, "P1")], ped=ped, variants=variants,
                        headers=[(path(pid, "variant"), names) for pid, names in HEADERS.items()])
    return Cohort(lines)


def inherited_from(calls: dict, child: str) -> str | None:
    if calls[child] == "1":
        for parent, other in (("father", "mother"), ("mother", "father")):
            if calls[parent] in "12" and calls[other] == "0":
                return parent
    return None


def test_pairs_equal_a_plain_version(cohort, family_calls):
    expected = Counter()
    records = [(i, f"G{i % 2}", calls) for i, calls in enumerate(family_calls, 2)]
    records += [(i, "G1", family_calls[21]) for i in (100, 102)]
    for pid, (one, other) in product(HEADERS, combinations(records, 2)):
        for child in ("child", "sister") if pid == "P1" else ("child", ):
            sides = {inherited_from(calls, child) for _, _, calls in (one, other)}
            if one[1] == other[1] and sides == {"father", "mother"}:
                expected[(pid, one[1], *sorted(f"{pid}_rec{i}" for i, *_ in (one, other)))] += 1
    found = discover_comphet(cohort).collect()
    assert {tuple(r)[:4]: r["num_aff"] for r in found} == expected
    assert len(found) == len(expected) == 4 and max(expected.values()) == 2


def test_errors_of_every_combination(cohort):
    found = {(r["pid"], r["child_id"]): r for r in trio_mendelian_errors(cohort).collect()}
    assert set(found) == {(pid, child) for pid in HEADERS for child in ("child", "sister", "absent")}
    for pid in HEADERS:
        # 27 combinations are called, and one site more; 5 are impossible for a child of 0, 2 for 1 and 5 for 2.
        assert found[pid, "child"][4:] == (28, 12, pytest.approx(12 / 28))
        assert found[pid, "absent"][4:] == (0, 0, None)


def test_genotypes_and_qualities_pair_by_position(cohort):
    first = {r["sampleID"]: r["GQ"] for r in tables.genos(cohort).where("pid = 'P2'").collect()}
    assert not first  # the first pedigree has supplied every site and sample
    second = Cohort(cohort.lines.with_manifest(cohort.lines.manifest.where("pedigree = 'P2'")))
    pairs = {(r["sampleID"], r["GQ"]) for r in tables.genos(second).collect()}
    assert pairs == {("mother", 21), ("child", 23), ("father", 25)}


def test_carriers_are_counted_on_each_records_own_line(cohort):
    status = {name: affected for name, _, _, affected in FAMILY}
    expected = {}
    for line in sorted(cohort.lines.vars.collect(), key=lambda line: line.line_no):
        pid = line.source_file.split("/")[2]
        calls = [(name[3:], line.genotypes[i]) for i, name in enumerate(HEADERS[pid])
                 if name.startswith("GT_") and len(line.genotypes) == len(HEADERS[pid])]
        counts = Counter((call, status[name]) for name, call in calls)
        expected.setdefault(f"{pid}_{line.rec_id}", (
            len(calls), counts["1", "2"], counts["2", "2"], counts["1", "1"], counts["2", "1"]))
    found = segregation_recount(cohort).collect()
    assert {row.var_dbID: tuple(row[-6:-1]) for row in found} == expected
    assert all(row.agrees == (tuple(row[4:8]) == tuple(row[-5:-1])) for row in found)


def test_equal_sample_names_keep_their_own_genotypes(spark, cohort, family_calls):
    records = spark.createDataFrame([(f"{pid}_rec{i}",) for pid in HEADERS for i in (2, 30, 101)], "var_dbID string")
    found = {(r.var_dbID, r.sampleID): str(r.GT) for r in tables.record_genotypes(cohort, records).collect()}
    assert found == {(f"{pid}_rec{i}", name[3:]): family_calls[i - 2][name[3:]]
                     for pid, names in HEADERS.items() for i in (2, 30) for name in names if name.startswith("GT_")}
