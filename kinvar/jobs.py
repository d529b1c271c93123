"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the landed line tables as ``<table>.parquet``; analyses also take the
folder of a wide store and then read its tables instead.  Each job reads them, builds what it needs lazily and returns the result unevaluated;
loaders and exports also write their outputs under the session's checkpoint
folder (see :mod:`kinvar.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinvar.plans import analyses as A
from kinvar.plans import checks as C
from kinvar.plans import statistics
from kinvar.plans import tables as T
from kinvar.plans import trios
from kinvar import schema
from kinvar.sources.cohort import Cohort
from kinvar.sources.cohort import scan_cohort as _scan_cohort
from kinvar.sources.headers import scan_headers as _scan_headers
from kinvar.sources.lines import LineTables
from kinvar.sources.manifest import scan_manifest as _scan_manifest
from kinvar.sources.store import is_store
from kinvar.operators.pairs import explode_pair_members as _explode_pair_members


def _lines(spark: SparkSession, source_dir: str) -> LineTables:
    return LineTables.read_parquet(spark, source_dir)


def _cohort(spark: SparkSession, source_dir: str) -> Cohort:
    return Cohort(_lines(spark, source_dir))


def _wide(spark: SparkSession, source_dir: str) -> A.WideTables:
    """The cohort's tables: built from line tables, or read where the folder is a wide store."""
    if is_store(spark, source_dir):
        return A.WideTables.from_store(spark, source_dir)
    return A.WideTables.from_lines(_lines(spark, source_dir))


# ---------------------------------------------------------------- scans

def scan_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid manifest lines with load ordinal and typed counts."""
    return _scan_manifest(_lines(spark, source_dir).manifest).valid


def scan_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete variant lines tagged with pedigree and affected count."""
    return _scan_cohort(_lines(spark, source_dir))


def scan_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genotype header samples per variant file, GT paired with GQ by position."""
    return _scan_headers(_lines(spark, source_dir).headers)


def load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data lines per manifest line and file kind, before deduplication."""
    return C.load_counts(_lines(spark, source_dir))


def quarantine_short_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data lines missing a field, per file kind."""
    return C.quarantine_short_lines(_lines(spark, source_dir))


def typed_variant_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every complete variant line typed, before deduplication."""
    return C.typed_variant_records(_cohort(spark, source_dir))


def unpivot_genotypes(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per complete variant line and header sample."""
    return T.unpivot_lines(_cohort(spark, source_dir))


def gado_percentile(spark: SparkSession, source_dir: str) -> DataFrame:
    """GADO percentile per manifest line and ranked gene."""
    return T.gado_percentile(_cohort(spark, source_dir))


# ---------------------------------------------------------------- tables

def table_family(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per pedigree with its size and affected count, from its first valid manifest line."""
    return T.family(_cohort(spark, source_dir))


def table_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per person of each pedigree, from the PED files, first line winning."""
    return T.samples(_cohort(spark, source_dir))


def table_genes(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per gene with its constraint scores, the first gene-file line winning."""
    return T.genes(_cohort(spark, source_dir))


def table_genes_hpo(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per pedigree and gene with phenotype scores and GADO percentile."""
    return T.genes_hpo(_cohort(spark, source_dir))


def table_vars_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per pedigree and record, typed (the analysis columns of the wide table)."""
    return T.vars_wide(_cohort(spark, source_dir))


def table_comphet(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per pedigree and pair, with both member record keys."""
    return T.comphet(_cohort(spark, source_dir))


def table_genos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long-form genotypes: one row per site and sample, the first line winning."""
    return T.genos(_cohort(spark, source_dir))


def table_vars_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split layout records: keys and the 21 record-level fields."""
    return T.vars_split(_cohort(spark, source_dir))


def table_vars_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split layout site scores of every loaded variant line, not deduplicated."""
    return T.vars_scores(_cohort(spark, source_dir))


def table_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalized layout: one row per site with its 43 site-level fields."""
    return T.sites(_cohort(spark, source_dir))


def table_consequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalized layout: one row per site and distinct annotation."""
    return T.consequence(_cohort(spark, source_dir))


def table_segregation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalized layout: per pedigree, site segregation counts and pair affected counts."""
    return T.segregation(_cohort(spark, source_dir))


def table_comphet_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalized layout pairs: one row per pair key and member site."""
    return T.comphet_members(_cohort(spark, source_dir))


def resolve_pair_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pair lines with members resolved to site keys and the normalized pair key."""
    return T.resolve_pair_sites(_cohort(spark, source_dir))


def unknown_pair_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pair members naming a record absent from their pedigree's variant file."""
    return T.unknown_pair_members(_cohort(spark, source_dir))


def explode_pair_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per stored pair and distinct member record key."""
    pairs = T.comphet(_cohort(spark, source_dir))
    return _explode_pair_members(pairs).select(
        "var_dbID", "pid", "gene", "member_key", "num_aff", "tot_aff",
    )


# ---------------------------------------------------------------- checks

def manifest_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pedigrees listed on several manifest lines, and whether the lines disagree."""
    return C.manifest_conflicts(_lines(spark, source_dir).manifest)


def ped_pid_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """PED lines whose pedigree id differs from the manifest pedigree naming the file."""
    return C.ped_pid_mismatch(_cohort(spark, source_dir))


def site_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site keys shared by records describing different variants."""
    return C.site_key_collisions(T.vars_wide(_cohort(spark, source_dir)))


def sample_id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample ids used by several pedigrees, with the pedigree whose genotypes are kept."""
    return C.sample_id_collisions(T.samples_ordered(_cohort(spark, source_dir)))


def record_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Variant lines dropped by first-wins, with the kept line and whether content differs."""
    return C.record_key_conflicts(T.typed_records(_cohort(spark, source_dir)))


def gene_annotation_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genes whose gene-level scores differ between pedigrees' gene files."""
    return C.gene_annotation_conflicts(_cohort(spark, source_dir))


def genotype_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each variant file's genotype header against its pedigree's PED samples."""
    return C.genotype_header_check(_cohort(spark, source_dir))


# ---------------------------------------------------------------- analyses

def rare_vars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rare records: population AF below 1% and cohort AF below 5%."""
    return A.rare_vars(_wide(spark, source_dir).vars).select(*schema.RECORD_COLUMNS)


def _single(spark: SparkSession, source_dir: str, analysis) -> DataFrame:
    t = _wide(spark, source_dir)
    return analysis(t, A.rare_vars(t.vars))


def _pairs(spark: SparkSession, source_dir: str) -> tuple[A.WideTables, A.PairSelection]:
    t = _wide(spark, source_dir)
    return t, A.PairSelection(t.comphet, A.rare_vars(t.vars))


def comphet_rare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs whose two members are both rare records."""
    t = _wide(spark, source_dir)
    return A.comphet_rare(t.comphet, A.rare_vars(t.vars))


def rare_vars_splice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recessive splice candidates outside regulatory consequences."""
    return _single(spark, source_dir, A.rare_vars_splice)


def rare_vars_splice_dnm(spark: SparkSession, source_dir: str) -> DataFrame:
    """De novo splice candidates in at least trios, outside regulatory consequences."""
    return _single(spark, source_dir, A.rare_vars_splice_dnm)


def rare_exonic_sv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recessive candidates among rare exonic structural variants."""
    return _single(spark, source_dir, A.rare_exonic_sv)


def rare_exonic_sv_dnm(spark: SparkSession, source_dir: str) -> DataFrame:
    """De novo or singleton-dominant exonic structural variants in at least trios."""
    return _single(spark, source_dir, A.rare_exonic_sv_dnm)


def rare_vars_reg_sv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recessive candidates among structural variants in regulatory elements."""
    return _single(spark, source_dir, A.rare_vars_reg_sv)


def rare_vars_reg_sv_dnm(spark: SparkSession, source_dir: str) -> DataFrame:
    """De novo structural variants in regulatory elements, in at least trios."""
    return _single(spark, source_dir, A.rare_vars_reg_sv_dnm)


def dnm_ddd_genes(spark: SparkSession, source_dir: str) -> DataFrame:
    """De novo or singleton-dominant candidates in the developmental-disorder gene panel."""
    return _single(spark, source_dir, A.dnm_ddd_genes)


def group_specific_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dominant VHL candidates in VHL pedigrees passing any variant-class rule."""
    return _single(spark, source_dir, A.group_specific_variants)


def group_rules_all_pedigrees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dominant candidates passing any variant-class rule, in every pedigree and gene."""
    return _single(spark, source_dir, A.group_rules_all_pedigrees)


def comphet_splice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segregating rare pairs with at least one splice-context member."""
    return _pairs(spark, source_dir)[1].comphet_splice()


def comphet_splice_coding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Splice pairs with a coding member."""
    return _pairs(spark, source_dir)[1].comphet_splice_coding()


def comphet_2splice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segregating rare pairs whose both members are splice-context variants."""
    return _pairs(spark, source_dir)[1].comphet_2splice()


def comphet_exonic_sv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segregating rare pairs with at least one exonic structural-variant member."""
    return _pairs(spark, source_dir)[1].comphet_exonic_sv()


def comphet_exonic_sv_coding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exonic-SV pairs with a coding or splice-site member."""
    return _pairs(spark, source_dir)[1].comphet_exonic_sv_coding()


def comphet_2exonic_sv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segregating rare pairs whose both members are exonic structural variants."""
    return _pairs(spark, source_dir)[1].comphet_2exonic_sv()


def comphet_reg_sv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segregating rare pairs with at least one regulatory structural-variant member."""
    return _pairs(spark, source_dir)[1].comphet_reg_sv()


def comphet_reg_sv_coding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regulatory-SV pairs with a coding or splice-site member."""
    return _pairs(spark, source_dir)[1].comphet_reg_sv_coding()


def comphet_splice_coding_anno(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of splice-plus-coding pairs with site, consequence, scores and frequencies."""
    return A.comphet_splice_coding_anno(*_pairs(spark, source_dir))


def comphet_exonic_sv_coding_anno(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of exonic-SV-plus-coding pairs with site, consequence, CADD and frequencies."""
    return A.comphet_exonic_sv_coding_anno(*_pairs(spark, source_dir))


def comphet_2exonic_sv_anno(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of two-exonic-SV pairs, without family size."""
    return A.comphet_2exonic_sv_anno(*_pairs(spark, source_dir))


def comphet_reg_sv_coding_anno(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of regulatory-SV-plus-coding pairs with site, consequence, CADD and frequencies."""
    return A.comphet_reg_sv_coding_anno(*_pairs(spark, source_dir))


def report_genotypes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored sample genotype behind each recessive splice candidate."""
    t = _wide(spark, source_dir)
    return A.report_genotypes(t, A.rare_vars_splice(t, A.rare_vars(t.vars)))


# ---------------------------------------------------------------- loaders and reports

def _load(spark: SparkSession, source_dir: str, layout: str, store: str | None) -> DataFrame:
    from kinvar.plans.layouts import load
    from kinvar.session import scratch_path

    return load(spark, _lines(spark, source_dir), store or scratch_path(spark, f"store-{layout}"), layout)


def load_wide(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Load the cohort into the wide layout under ``store``; ``table_name, row_count``."""
    return _load(spark, source_dir, "wide", store)


def load_split(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Load the cohort into the split layout under ``store``; ``table_name, row_count``."""
    return _load(spark, source_dir, "split", store)


def load_normalized(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Load the cohort into the normalized layout under ``store``; ``table_name, row_count``."""
    return _load(spark, source_dir, "normalized", store)


def analysis_reports(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the wide layout, then run every report and export it; ``report, row_count``.

    ``work_dir`` receives ``store/``, ``reports/`` (typed, versioned report rows) and
    ``exports/`` (one TSV per report).
    """
    import os

    from kinvar.plans.layouts import load
    from kinvar.plans.reports import analysis_reports as run_reports
    from kinvar.session import scratch_path

    work = work_dir or scratch_path(spark, "analysis")
    store = os.path.join(work, "store")
    # The reports read records, pairs, families and phenotype rows, not genotypes.
    load(spark, _lines(spark, source_dir), store, "wide", with_genos=False)
    return run_reports(spark, store, os.path.join(work, "reports"), os.path.join(work, "exports"))


# ---------------------------------------------------------------- review queries

def segregation_recount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upstream carrier counts beside the counts recomputed from genotypes and PED status."""
    return C.segregation_recount(_cohort(spark, source_dir))


def _all_reports(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The eleven reports; the tables they share are built once."""
    from kinvar.plans.reports import compute_reports, stored_candidates
    from kinvar.session import scratch_path
    from kinvar.sources.store import stored_table

    t, work = _wide(spark, source_dir), scratch_path(spark, "candidates")
    shared = t.scoped(family=stored_table(t.family, work, "family"),
                      genes_hpo=stored_table(t.genes_hpo, work, "genes_hpo", ("pid", "gene")))
    return compute_reports(shared, *stored_candidates(t, work))


def candidate_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per pedigree in each of the eleven reports."""
    from kinvar.plans.reports import candidate_summary as summarise

    return summarise(_all_reports(spark, source_dir))


def recurrent_candidate_genes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genes ranked by how many pedigrees have a candidate in them, with counts per inheritance model."""
    from kinvar.plans.reports import recurrent_candidate_genes as rank_genes

    return rank_genes(_all_reports(spark, source_dir), _wide(spark, source_dir).genes)


def comphet_phase_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each rare pair's members sit in trans, per affected child with both parents."""
    cohort, t = _cohort(spark, source_dir), _wide(spark, source_dir)
    pairs = A.comphet_rare(t.comphet, A.rare_vars(t.vars))
    members = pairs.select(F.explode(F.array("v1", "v2")).alias("var_dbID"))
    return A.comphet_phase_check(pairs, t.samples, T.record_genotypes(cohort, members))


# ---------------------------------------------------------------- trios

def discover_comphet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of rare records that affected children inherited one from each parent, from genotypes alone."""
    return trios.discover_comphet(_cohort(spark, source_dir))


def trio_mendelian_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per child, how many genotypes its recorded parents cannot have passed on."""
    return trios.trio_mendelian_errors(_cohort(spark, source_dir))


# ---------------------------------------------------------------- statistics over all families

def recount_cohort_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """How common each site is among the cohort's persons, from their genotypes, beside the stated frequency."""
    return statistics.recount_cohort_frequencies(_cohort(spark, source_dir))


def match_structural_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many pedigrees share each structural variant, allowing for differing breakpoints."""
    t = _wide(spark, source_dir)
    return statistics.match_structural_variants(t.vars, t.family)


def study_group_gene_burden(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genes in which pedigrees of the VHL study group have rare damaging variants more often than others."""
    return statistics.study_group_gene_burden(group_rules_all_pedigrees(spark, source_dir), _wide(spark, source_dir).family)
