"""Conversions, rounding and predicates on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinvar.functions import predicates as P
from kinvar.functions.convert import ascii_lower, printf_3f, to_double, to_long


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", T.StringType())]))


def test_to_double_accepts_plain_decimals_only(spark):
    # Made-up field texts, including malformed ones.
    texts = ["1", "-2.5", "+.5", "5.", "1e3", "1.5E-2", "NA", "", "NaN", "Infinity", "inf", " 1",
             "1d", "0x10", "1.2.3", "e5", "-", None]
    got = [r[0] for r in _one_column(spark, texts).select(to_double("x")).collect()]
    assert got == [1.0, -2.5, 0.5, 5.0, 1000.0, 0.015] + [None] * 12


def test_to_long_accepts_whole_numbers(spark):
    texts = ["3", "-4", "3.0", "3.", "2.00", "1e3", "3.5", "NA", "", "NaN", "9223372036854775807",
             "99999999999999999999", "1e30", None]
    got = [r[0] for r in _one_column(spark, texts).select(to_long("x")).collect()]
    assert got == [3, -4, 3, 3, 2, 1000, None, None, None, None, 9223372036854775807, None, None, None]


def test_column_and_name_forms_agree(spark):
    texts = ["3", "3.0", "1e3", "3.5", "NA", "", "x", "-0.25"]
    df = _one_column(spark, texts)
    rows = df.select(to_long("x"), to_long(F.col("x")), to_double("x"), to_double(F.col("x"))).collect()
    for r in rows:
        assert r[0] == r[1]
        assert r[2] == r[3]


def test_printf_rounding_matches_c(spark):
    # (rank, lines) -> %.3f of 1 - rank / lines; 13/16 = 0.8125 is an exact tie and rounds to even.
    cases = [(3, 16, 0.812), (1, 16, 0.938), (4, 16, 0.75), (1, 3, 0.667), (2, 3, 0.333),
             (16, 16, 0.0), (20, 16, -0.25), (5, 8, 0.375)]
    df = spark.createDataFrame([(r, n) for r, n, _ in cases], "rank long, n long")
    got = [row[0] for row in df.select(printf_3f(F.lit(1.0) - F.col("rank") / F.col("n"))).collect()]
    assert got == [c[2] for c in cases]


def test_ascii_lower_leaves_other_letters(spark):
    df = _one_column(spark, ["VHL5", "Vhl", "ÄVHL"])
    assert [r[0] for r in df.select(ascii_lower("x")).collect()] == ["vhl5", "vhl", "Ävhl"]


def _records(spark, rows, columns):
    return spark.createDataFrame(rows, columns)


def test_rarity_boundary(spark):
    # Only 0.009 is rare; 0.01 exactly and a missing frequency are not.
    df = _records(spark, [(0.009, 0.0), (0.01, 0.0), (None, 0.0), (0.001, 0.05)], "max_pop_af double, cohort_af double")
    assert df.where(P.is_rare()).count() == 1


def test_splice_boundary(spark):
    rows = [(0.6, None), (None, 0.7), (0.59, None), (None, None)]
    df = _records(spark, rows, "SpliceAI_SNP_SpliceAI_max double, SpliceAI_INDEL_SpliceAI_max double")
    got = [r[0] for r in df.select(P.holds(P.is_splice_hit())).collect()]
    assert got == [True, True, False, False]


_SEG = "tot_aff long, het_aff long, sup_dnm long, hom_unaff long, het_unaff long, n_all long, cohort_het long"


def test_singleton_dominant_passes_only_the_second_denovo_rule(spark):
    df = _records(spark, [(1, 1, 0, 0, 0, 3, 0)], _SEG)
    assert df.where(P.is_denovo_or_singleton()).count() == 1
    assert df.where(P.is_denovo_supported()).count() == 0


def test_denovo_with_unaffected_homozygote_passes_only_the_first_rule(spark):
    df = _records(spark, [(1, 0, 1, 1, 0, 3, 0)], _SEG)
    assert df.where(P.is_denovo_supported()).count() == 1
    assert df.where(P.is_denovo_or_singleton()).count() == 0


def test_duo_is_never_denovo(spark):
    df = _records(spark, [(1, 1, 1, 0, 0, 2, 0)], _SEG)
    assert df.where(P.is_denovo_supported()).count() == 0
    assert df.where(P.is_denovo_or_singleton()).count() == 0


_RULES = ("consequence string, var_type string, ReMM_score double, LinSight double, "
          "SpliceAI_SNP_SpliceAI_max double, SpliceAI_INDEL_SpliceAI_max double, CADD_PhredScore double")


@pytest.mark.parametrize("row, passes", [
    (("intergenic_variant", "SNV", None, 0.5, None, None, None), True),  # rule 2 ignores consequence
    (("exonic_sv", "DEL:MEI", None, None, None, None, None), False),     # mobile elements are not rule 3
    (("exonic_sv", "DEL", None, None, None, None, None), True),
    (("enhancer_variant", "SNV", 0.8, None, None, None, None), True),
    (("enhancer_variant", "SNV", 0.79, None, None, None, None), False),
    (("intron_variant", "SNV", None, None, 0.5, None, None), True),
    (("missense_variant", "SNV", None, None, None, None, 20.0), True),
    (("missense_variant", "SNV", None, None, None, None, None), False),
    (("stop_gained&splice_region_variant", "SNV", None, None, None, None, None), False),
    (("stop_gained", "SNV", None, None, None, None, None), True),
])
def test_group_rules(spark, row, passes):
    df = _records(spark, [row], _RULES)
    assert df.where(P.passes_group_rules()).count() == (1 if passes else 0)


def test_structural_types_include_mobile_elements(spark):
    df = _records(spark, [("DEL:MEI",), ("SNV",)], "var_type string")
    assert df.where(P.is_structural()).count() == 1


def test_pedigree_match_ignores_case(spark):
    df = _records(spark, [("vhl5",), ("FAMVhL",), ("FAM1",)], "pid string")
    assert df.where(P.pedigree_contains("VHL")).count() == 2
