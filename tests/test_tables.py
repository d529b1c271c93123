"""Table builders on a small hand-made cohort with odd rows."""

from __future__ import annotations

import pytest

from kinvar.operators.pairs import explode_pair_members
from kinvar.plans import analyses as A
from kinvar.plans import checks, tables
from kinvar.sources.cohort import Cohort
from kinvar.sources.headers import scan_headers
from kinvar.sources.manifest import scan_manifest

from helpers import line_tables, manifest_row, variant_row

TRIO_VARS = "/cohort/P1/P1.variant.tsv"
DUO_VARS = "/cohort/P2/P2.variant.tsv"


def _gene_line(source, line_no, gene, pli="0.5", gado_z="1.0"):
    return (source, line_no, f"ID{line_no}", gene, gado_z, "0.2", "HP:1", "d", "AD", pli, "0.1",
            "1000", "1.0", "2.0", "0.3", "0.4")


@pytest.fixture(scope="module")
def cohort(spark):
    # A made-up two-pedigree cohort with deliberately odd lines, invented for these tests.
    manifest = [
        manifest_row(1, "P1", "3", "1", day=1),
        manifest_row(2, "P2", "2", "1", day=2),
        manifest_row(3, "P3", "three", "1", day=3),          # not a count: rejected
        manifest_row(4, "P4", "3.0", "1", day=4,              # whole decimal: valid, no files
                     files={"comphet_file": None}),
        manifest_row(5, "P5", "2.0", "1.0", day=5),           # valid, files without lines
    ]
    ped = [
        ("/cohort/P1/P1.pedigree.tsv", 1, "#family file", None, None, None, None, None),
        ("/cohort/P1/P1.pedigree.tsv", 2, "P1", "P1_P", "P1_F", "P1_M", "1", "2"),
        ("/cohort/P1/P1.pedigree.tsv", 3, "P1", "P1_F", "0", "0", "1", "1"),
        ("/cohort/P1/P1.pedigree.tsv", 4, "P1", "P1_M", "0", "0", "2", "1"),
        ("/cohort/P1/P1.pedigree.tsv", 5, "P1", "P1_P", "P1_F", "P1_M", "1", "1"),   # repeated sample: first wins
        ("/cohort/P2/P2.pedigree.tsv", 1, "p2", "P2_P", "0", "P2_M", "2", "2"),      # lower-case pid
        ("/cohort/P2/P2.pedigree.tsv", 2, "p2", "P2_M", "0", "0", "2", "1"),
    ]
    gado = [
        ("/cohort/P1/P1.gado.tsv", 2, "x", "A", "1", "5"),
        ("/cohort/P1/P1.gado.tsv", 3, "x", "B", "2", "4"),
        ("/cohort/P1/P1.gado.tsv", 4, "x", "A", "3", "3"),
        ("/cohort/P1/P1.gado.tsv", 5, "#comment", None, None, None),
        ("/cohort/P1/P1.gado.tsv", 6, "x", "C", "4", None),     # short line: still counted and ranked
        ("/cohort/P2/P2.gado.tsv", 2, "x", "A", "1", "1"),
    ]
    genes = [
        _gene_line("/cohort/P1/P1.gene.tsv", 2, "A", pli="0.9"),
        _gene_line("/cohort/P1/P1.gene.tsv", 3, "B"),
        _gene_line("/cohort/P1/P1.gene.tsv", 4, "D"),            # not ranked: NULL percentile
        _gene_line("/cohort/P2/P2.gene.tsv", 2, "A", pli="0.1"),  # later pedigree: loses first-wins
    ]
    variants = [
        variant_row(TRIO_VARS, 2, ["1", "0", "0", "99", "80", "70"], gene="A", rec_id="r1",
                    consequence="splice_donor_variant", SpliceAI_SNP_SpliceAI_max="0.9",
                    sup_rec="1", hom_unaff="0"),
        variant_row(TRIO_VARS, 3, ["1", "1", "0", "99", "80", "-1"], gene="A", rec_id="r2",
                    consequence="stop_gained", max_pop_af="NaN"),                    # not rare
        variant_row(TRIO_VARS, 4, ["1", "0", "1", "50", "60", "70"], gene="A", rec_id="r3",
                    consequence="missense_variant"),
        (TRIO_VARS, 5, "#comment line", *([None] * 63), None),
        variant_row(TRIO_VARS, 6, None, gene="A", rec_id="r4", var_type=None),      # short line
        variant_row(TRIO_VARS, 7, ["1", "0", "0", "99", "80", "70"], gene="A", rec_id="r1",
                    consequence="intron_variant"),                                  # repeated id: first wins
        variant_row(DUO_VARS, 2, ["2", "40", "1", "30"], gene="A", rec_id="r1", start="1002"),
        variant_row(DUO_VARS, 3, ["1", "40", "0", "30"], gene="B", rec_id="r2", start="1002"),  # same site, other gene
    ]
    headers = [
        (TRIO_VARS, ["GT_P1_P", "GT_P1_F", "GT_P1_M", "GQ_P1_P", "GQ_P1_F", "GQ_P1_M"]),
        (DUO_VARS, ["GT_P2_P", "GQ_P2_P", "GT_P2_M", "GQ_P2_M"]),                   # interleaved
    ]
    comphet = [
        ("/cohort/P1/P1.comphet.tsv", 2, "c1", "A", "r1", "r3", "1"),
        ("/cohort/P1/P1.comphet.tsv", 3, "c2", "A", "r3", "r1", "1"),   # swapped pair
        ("/cohort/P1/P1.comphet.tsv", 4, "c3", "A", "r3", "r3", "1"),   # self pair
        ("/cohort/P1/P1.comphet.tsv", 5, "c4", "A", "r1", "r2", "1"),   # one member common
        ("/cohort/P1/P1.comphet.tsv", 6, "c5", "A", "r1", "r9", "1"),   # unknown member
        ("/cohort/P1/P1.comphet.tsv", 7, "c1", "A", "r2", "r2", "1"),   # reused pair id: first wins
    ]
    lines = line_tables(spark, manifest, ped, gado, genes, variants, headers, comphet)
    return Cohort(lines)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_manifest_validation(cohort):
    scan = scan_manifest(cohort.lines.manifest)
    assert _rows(scan.valid, "manifest_ord", "manifest_line", "n_all") == [(1, 1, 3), (2, 2, 2), (3, 5, 2)]
    assert _rows(scan.rejected, "manifest_line") == [(3,), (4,)]


def test_gado_percentile_with_repeated_gene(cohort):
    perc = tables.gado_percentile(cohort).where("pid = 'P1'")
    # N = 4 data lines; A takes its last rank 3; C's short line still counts.
    assert _rows(perc, "gene", "rank", "n_lines", "gado_perc") == [
        ("A", 3, 4, 0.25), ("B", 2, 4, 0.5), ("C", 4, 4, 0.0)]


def test_genes_first_line_wins_and_unranked_gene_is_null(cohort):
    assert _rows(tables.genes(cohort), "gene", "pLI_exac") == [("A", 0.9), ("B", 0.5), ("D", 0.5)]
    hpo = tables.genes_hpo(cohort)
    assert _rows(hpo, "pid", "gene", "gado_perc") == [
        ("P1", "A", 0.25), ("P1", "B", 0.5), ("P1", "D", None), ("P2", "A", 0.0)]


def test_samples_keep_ped_pid_and_first_line(cohort):
    got = _rows(tables.samples(cohort), "pid", "sample_id", "affected")
    assert got == [("P1", "P1_F", 1), ("P1", "P1_M", 1), ("P1", "P1_P", 2), ("p2", "P2_M", 1), ("p2", "P2_P", 2)]
    mismatch = checks.ped_pid_mismatch(cohort)
    assert _rows(mismatch, "pedigree", "pid", "same_ignoring_case") == [("P2", "p2", True), ("P2", "p2", True)]


def test_records_skip_comments_and_short_lines(cohort):
    wide = tables.vars_wide(cohort)
    assert _rows(wide, "var_dbID", "consequence") == [
        ("P1_r1", "splice_donor_variant"), ("P1_r2", "stop_gained"), ("P1_r3", "missense_variant"),
        ("P2_r1", "missense_variant"), ("P2_r2", "missense_variant")]
    assert _rows(wide.where("var_dbID = 'P1_r2'"), "max_pop_af") == [(None,)]
    short = checks.quarantine_short_lines(cohort.lines)
    assert _rows(short, "file_kind", "line_no") == [("gado", 6), ("vars", 6)]
    conflicts = checks.record_key_conflicts(tables.typed_records(cohort))
    assert _rows(conflicts, "var_dbID", "line_no", "kept_line_no", "same_content") == [("P1_r1", 7, 2, False)]


def test_one_site_two_genes(cohort):
    assert tables.vars_scores(cohort).where("var_uniqueID = 'chr1_1002_A_C'").count() == 3
    assert tables.sites(cohort).where("var_dbID = 'chr1_1002_A_C'").count() == 1
    assert tables.consequence(cohort).where("var_dbID = 'chr1_1002_A_C'").count() == 3


def test_genotypes_pair_across_header_layouts(cohort):
    genos = tables.genos(cohort)
    # Four trio sites with three samples each; the duo's one site adds its two samples once.
    assert genos.count() == 4 * 3 + 2
    assert _rows(genos.where("var_uniqueID = 'chr1_1002_A_C'"), "sampleID", "GT", "GQ", "pid") == [
        ("P1_F", 0, 80, "P1"), ("P1_M", 0, 70, "P1"), ("P1_P", 1, 99, "P1"), ("P2_M", 1, 30, "P2"), ("P2_P", 2, 40, "P2")]
    assert _rows(genos.where("var_uniqueID = 'chr1_1003_A_C'"), "sampleID", "GQ") == [
        ("P1_F", 80), ("P1_M", -1), ("P1_P", 99)]
    heads = scan_headers(cohort.lines.headers)
    assert _rows(heads.where(f"source_file = '{DUO_VARS}'"), "sample", "gt_pos", "gq_pos", "name_match") == [
        ("P2_M", 2, 3, True), ("P2_P", 0, 1, True)]


def test_pairs(cohort):
    pairs = tables.comphet(cohort)
    assert _rows(pairs.where("var_dbID = 'P1_c1'"), "v1", "v2") == [("P1_r1", "P1_r3")]
    rare = A.rare_vars(tables.vars_wide(cohort))
    assert _rows(A.comphet_rare(pairs, rare), "var_dbID") == [("P1_c1",), ("P1_c2",), ("P1_c3",)]
    members = explode_pair_members(pairs)
    assert _rows(members.where("var_dbID = 'P1_c3'"), "member_key") == [("P1_r3",)]
    # A record id on several lines takes the site of its last line (r1 -> line 7).
    resolved = tables.resolve_pair_sites(cohort)
    assert _rows(resolved, "line_no", "pair_key") == [
        (2, "A_chr1_1007_A_C_chr1_1004_A_C"), (3, "A_chr1_1004_A_C_chr1_1007_A_C"),
        (4, "A_chr1_1004_A_C_chr1_1004_A_C"), (5, "A_chr1_1007_A_C_chr1_1003_A_C"),
        (7, "A_chr1_1003_A_C_chr1_1003_A_C")]
    unknown = tables.unknown_pair_members(cohort)
    assert _rows(unknown, "line_no", "member", "rec_id") == [(6, "v2", "r9")]
    assert tables.comphet_members(cohort).where("var_dbID = 'A_chr1_1004_A_C_chr1_1004_A_C'").count() == 1


def test_load_counts_include_short_lines_and_missing_files(cohort):
    counts = checks.load_counts(cohort.lines)
    got = {(r["manifest_line"], r["file_kind"]): r["n_lines"] for r in counts.collect()}
    assert got[(1, "vars")] == 5 and got[(1, "gado")] == 4 and got[(1, "ped")] == 4
    assert got[(5, "vars")] == 0
    assert (3, "vars") not in got and (4, "vars") not in got


def test_self_pair_annotates_one_row(cohort, spark):
    t = A.WideTables.from_lines(cohort.lines)
    sel = A.PairSelection(t.comphet, A.rare_vars(t.vars))
    annotated = A.annotate_pairs(sel.comphet_rare(), t, A.SV_BOTH_PAIR_COLUMNS, with_family=False)
    per_pair = {r["var_dbID"]: r["n"] for r in annotated.groupBy("var_dbID").count().withColumnRenamed("count", "n").collect()}
    assert per_pair == {"P1_c1": 2, "P1_c2": 2, "P1_c3": 1}
