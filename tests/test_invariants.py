"""Relations that must hold between queries on any cohort."""

from __future__ import annotations

import pytest

from kinvar import jobs

from helpers import rows_of

SUBSETS = [
    ("comphet_2splice", "comphet_splice"),
    ("comphet_2exonic_sv", "comphet_exonic_sv"),
    ("comphet_splice_coding", "comphet_splice"),
    ("comphet_exonic_sv_coding", "comphet_exonic_sv"),
    ("comphet_reg_sv_coding", "comphet_reg_sv"),
    ("comphet_splice", "comphet_rare"),
    ("group_specific_variants", "group_rules_all_pedigrees"),
]


@pytest.mark.parametrize("part, whole", SUBSETS)
def test_subset(spark, data_root, part, whole):
    folder = str(data_root / "sf0.01")
    assert set(rows_of(getattr(jobs, part)(spark, folder))) <= set(rows_of(getattr(jobs, whole)(spark, folder)))


def test_rare_pairs_have_rare_members(spark, data_root):
    folder = str(data_root / "sf0.001")
    rare = {r["var_dbID"] for r in jobs.rare_vars(spark, folder).select("var_dbID").collect()}
    for r in jobs.comphet_rare(spark, folder).collect():
        assert r["v1"] in rare and r["v2"] in rare


def test_two_pair_formulations_agree(spark, data_root):
    from pyspark.sql import functions as F

    from kinvar.functions.predicates import holds, pair_segregates
    from kinvar.operators.pairs import (
        PAIR_COLUMNS, both_members, either_member, flag_pair_members, member_flags, one_row_per_pair,
        pairs_with_members,
    )
    from kinvar.plans.analyses import PAIR_CLASSES, WideTables
    from kinvar.sources.lines import LineTables

    t = WideTables.from_lines(LineTables.read_parquet(spark, str(data_root / "sf0.01")))
    rare = t.vars.where("max_pop_af < 0.01 AND cohort_af < 0.05")
    classes = {name: make() for name, make in PAIR_CLASSES.items()}
    two_joins = pairs_with_members(t.comphet, member_flags(rare, classes))
    one_pass = flag_pair_members(t.comphet, rare, classes)
    for name in classes:
        either_a = two_joins.where(holds(pair_segregates()) & either_member(name)).select(*PAIR_COLUMNS)
        either_b = one_row_per_pair(one_pass.where(holds(pair_segregates()) & F.col(f"any_{name}")))
        both_a = two_joins.where(both_members(name)).select(*PAIR_COLUMNS)
        both_b = one_row_per_pair(one_pass.where(F.col(f"all_{name}")))
        assert rows_of(either_a) == rows_of(either_b), name
        assert rows_of(both_a) == rows_of(both_b), name
