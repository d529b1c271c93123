"""Reanalysis with newer annotations, on a cohort made up for the tests."""

from __future__ import annotations

from kinvar.plans.layouts import WIDE, load
from kinvar.plans.reanalyse import reanalyse
from kinvar.plans.reports import analysis_reports
from kinvar.sources.cohort import Cohort
from kinvar.sources.store import read_table

from helpers import line_tables, manifest_row, rows_of, variant_row

CANDIDATE = {"SpliceAI_SNP_SpliceAI_max": "0.9", "sup_rec": "1", "consequence": "intron_variant"}


def test_newer_annotations_change_the_candidates(spark, tmp_dir):
    def line(pid, number, **fields):
        return variant_row(f"/cohort/{pid}/{pid}.variant.tsv", number, **{**CANDIDATE, **fields})

    variants = [
        line("OLD", 2, gene="LOST", start="10", end="10"),
        line("OLD", 3, gene="FOUND", start="20", end="20", SpliceAI_SNP_SpliceAI_max="NA"),
        line("OLD", 4, gene="KEPT", start="30", end="30"),
        line("OLD", 5, gene="LONGER", start="40", end="49"),
        # No candidates of their own: they do not segregate.
        line("NEW", 2, start="10", end="10", sup_rec="0", max_pop_af="0.3"),
        line("NEW", 3, start="2e1", end="20", sup_rec="0"),
        line("NEW", 4, start="20", end="20", sup_rec="0", SpliceAI_SNP_SpliceAI_max="0.1"),  # a later line of the same file
        line("NEW", 5, start="40", end="40", sup_rec="0", max_pop_af="0.3"),  # another variant: it ends earlier
        line("MID", 2, start="10", end="10", sup_rec="0", max_pop_af="0.001"),
    ]
    manifest = [manifest_row(1, "NEW", day=9), manifest_row(2, "OLD", day=1), manifest_row(3, "MID", day=5)]
    genes = [("/cohort/OLD/OLD.gene.tsv", i, f"ENSG{i}", gene, *["0"] * 12)
             for i, gene in enumerate(("LOST", "FOUND", "KEPT", "LONGER"), 2)]
    lines = line_tables(spark, manifest, genes=genes, variants=variants)
    store, reports, exports = (f"{tmp_dir}/{name}" for name in ("store", "reports", "exports"))
    load(spark, lines, store, WIDE)
    analysis_reports(spark, store, reports, exports)

    changes = rows_of(reanalyse(spark, Cohort(lines), store, reports, exports))
    assert changes == [("splice_recessive_vars", "OLD", "FOUND", "gained"), ("splice_recessive_vars", "OLD", "LOST", "lost")]
    stored = {(r["pid"], r["rec_id"]): r for r in read_table(spark, store, "vars").collect()}
    assert len(stored) == len(variants)
    assert {stored[pid, "rec2"]["max_pop_af"] for pid in ("OLD", "NEW", "MID")} == {0.3}
    assert stored["OLD", "rec3"]["sup_rec"] == 1 and stored["OLD", "rec5"]["end"] == 49
    assert reanalyse(spark, Cohort(lines), store, reports, exports).isEmpty()
