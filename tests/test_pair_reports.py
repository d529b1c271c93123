"""Every pair class and its annotated report, on hand-made records and pairs."""

from __future__ import annotations

import pytest

from kinvar.plans import analyses as A

# Name: consequence, variant type, splice score.
RECORDS = {
    "splice": ("intron_variant", "SNV", 0.7),
    "donor": ("splice_donor_variant", "SNV", 0.6),
    "weak": ("intron_variant", "SNV", 0.59),
    "missense": ("missense_variant", "SNV", None),
    "exonic": ("exonic_sv", "DEL", None),
    "exonic2": ("exonic_sv", "INV", None),
    "enhancer": ("enhancer_variant", "DUP", None),
}
# Members, affected carriers of two affected, gene.
PAIRS = [
    ("splice", "missense", 2, "G"), ("splice", "weak", 2, "G"), ("splice", "donor", 2, "G"),
    ("splice", "splice", 2, "G"), ("exonic", "missense", 2, "G"), ("exonic", "exonic2", 2, "G"),
    ("exonic", "donor", 2, "G"), ("exonic", "splice", 2, "H"), ("enhancer", "missense", 2, "G"),
    ("enhancer", "weak", 2, "G"), ("donor", "missense", 1, "G"), ("splice", "unknown", 2, "G"),
]
SELECTED = {
    "comphet_splice": {"splice+missense", "splice+weak", "splice+donor", "splice+splice", "exonic+donor", "exonic+splice"},
    "comphet_splice_coding": {"splice+missense", "exonic+donor", "exonic+splice"},
    "comphet_2splice": {"splice+donor", "splice+splice"},
    "comphet_exonic_sv": {"exonic+missense", "exonic+exonic2", "exonic+donor", "exonic+splice"},
    "comphet_exonic_sv_coding": {"exonic+missense", "exonic+donor"},
    "comphet_2exonic_sv": {"exonic+exonic2"},
    "comphet_reg_sv": {"enhancer+missense", "enhancer+weak"},
    "comphet_reg_sv_coding": {"enhancer+missense"},
}
# Report: its columns and its pairs, best gene first.
ANNOTATED = {
    "comphet_splice_coding_anno": (A.SPLICE_PAIR_COLUMNS, ["exonic+splice", "exonic+donor", "splice+missense"]),
    "comphet_exonic_sv_coding_anno": (A.SV_PAIR_COLUMNS, ["exonic+donor", "exonic+missense"]),
    "comphet_2exonic_sv_anno": (A.SV_BOTH_PAIR_COLUMNS, ["exonic+exonic2"]),
    "comphet_reg_sv_coding_anno": (A.SV_PAIR_COLUMNS, ["enhancer+missense"]),
}


@pytest.fixture(scope="module")
def cohort(spark):
    records = spark.createDataFrame(
        [(name, *fields, None, "chr1", 10, 11, "A", "C", "NA", 20.0, 0.001, 0.01, 1, 0) for name, fields in RECORDS.items()],
        "var_dbID string, consequence string, var_type string, SpliceAI_SNP_SpliceAI_max double, "
        "SpliceAI_INDEL_SpliceAI_max double, chr string, start long, end long, ref string, alt string, aa_change string, "
        "CADD_PhredScore double, max_pop_af double, cohort_af double, cohort_het long, cohort_hom long")
    pairs = spark.createDataFrame(
        [(f"{v1}+{v2}", "P", 2, gene, v1, v2, carriers) for v1, v2, carriers, gene in PAIRS],
        "var_dbID string, pid string, tot_aff long, gene string, v1 string, v2 string, num_aff long")
    tables = A.WideTables(
        family=spark.createDataFrame([("P", 4)], "pid string, n_all long"),
        genes_hpo=spark.createDataFrame([("P", "G", 0.5), ("P", "H", 0.9)], "pid string, gene string, gado_perc double"))
    return tables, A.PairSelection(pairs, records)


@pytest.mark.parametrize("name", SELECTED)
def test_selected_pairs(cohort, name):
    found = [row["var_dbID"] for row in getattr(cohort[1], name)().collect()]
    assert sorted(found) == sorted(SELECTED[name])


@pytest.mark.parametrize("name", ANNOTATED)
def test_annotated_members(cohort, name):
    columns, pairs = ANNOTATED[name]
    report = getattr(A, name)(*cohort)
    assert report.columns == list(columns)
    rows = report.collect()
    assert [row["var_dbID"] for row in rows] == [pair for pair in pairs for _ in range(2)]
    members = sorted((row["var_dbID"], row["consequence"]) for row in rows)
    assert members == sorted((pair, RECORDS[member][0]) for pair in pairs for member in pair.split("+"))
