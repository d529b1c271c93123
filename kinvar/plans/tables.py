"""Table builders: from tagged file lines to the typed tables of the three layouts.

Rules shared by every builder:

* Only complete data lines (no comment, no missing field) of files named by
  valid manifest lines are stored.
* Keys are built from the raw text first; values are converted afterwards.
* A duplicate key keeps the first row in load order (manifest line, then line
  number), see :func:`kinvar.operators.dedup.first_wins`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinvar import schema
from kinvar.functions.convert import convert, to_double, to_long
from kinvar.functions.keys import pair_key, record_key, site_key
from kinvar.operators.dedup import first_wins, last_wins
from kinvar.operators.gado import gado_percentile as _gado_percentile
from kinvar.operators.genotypes import unpivot_genotypes
from kinvar.sources.cohort import Cohort
from kinvar.sources.headers import header_slots_by_position
from kinvar.sources.lines import PACKED, complete_lines, packed_fields, unpacked


def _typed_fields(names=schema.VARIANT_FIELD_NAMES):
    return [convert(n, schema.VARIANT_FIELD_KINDS[n]).alias(n) for n in names]


# ---------------------------------------------------------------- dimensions

def family(cohort: Cohort) -> DataFrame:
    """One row per pedigree id (case kept) with the counts of its first valid manifest line."""
    kept = first_wins(cohort.manifest, ["pid"], ["manifest_line"])
    return kept.select("pid", "n_all", "n_affected")


def samples_ordered(cohort: Cohort) -> DataFrame:
    """PED rows keyed by the PED line's own pid and sample, first line winning; keeps load order."""
    ped = cohort.tagged("ped", pid_as="pedigree")
    kept = first_wins(ped, ["pid", "sample_id"])
    return kept.select(
        "pid", "sample_id", "father_id", "mother_id",
        to_long("sex").alias("sex"), to_long("affected").alias("affected"),
        "manifest_line", "line_no",
    )


def samples(cohort: Cohort) -> DataFrame:
    """One row per person of each pedigree."""
    return samples_ordered(cohort).drop("manifest_line", "line_no")


def genes(cohort: Cohort) -> DataFrame:
    """One row per gene with its constraint scores from its first gene-file line."""
    kept = first_wins(cohort.tagged("genes"), ["gene"])
    return kept.select("gene", *[convert(c, kind).alias(c) for c, kind in schema.GENE_SCORES])


def gado_percentile(cohort: Cohort) -> DataFrame:
    """Per valid manifest line and ranked gene: rank, file line count and percentile."""
    return _gado_percentile(cohort.tagged("gado", complete=False))


def genes_hpo(cohort: Cohort) -> DataFrame:
    """One row per pedigree and gene: phenotype scores and GADO percentile (T4).

    The first gene line per (pedigree, gene) wins; its percentile comes from the
    GADO file of the same manifest line, NULL when the gene is not ranked there.
    """
    kept = first_wins(cohort.tagged("genes"), ["pid", "gene"]).select(
        "manifest_line", "line_no", "pid", "gene",
        to_double("gado_zscore").alias("gado_zscore"),
        to_double("exomiser_gene_pheno_score").alias("exomiser_gene_pheno_score"),
    )
    perc = gado_percentile(cohort).select("manifest_line", "gene", "gado_perc")
    return kept.join(perc, ["manifest_line", "gene"], "left").select(
        "pid", "gene", "gado_zscore", "exomiser_gene_pheno_score", "gado_perc",
    )


# ---------------------------------------------------------------- records

_RECORD_HEAD = ("manifest_line", "line_no", "var_dbID", "var_uniqueID", "pid", "tot_aff")


def raw_records(cohort: Cohort) -> DataFrame:
    """Complete variant lines of valid manifest lines with their keys, fields still as text.

    Keys come from the raw text, so deduplication can run before conversion: the
    shuffle then carries text, and only the surviving rows are converted, in the
    tasks after the shuffle.
    """
    return cohort.tagged("vars").select(
        "manifest_line", "line_no",
        record_key("pid", "rec_id").alias("var_dbID"),
        site_key().alias("var_uniqueID"),
        "pid", "tot_aff",
        *schema.VARIANT_FIELD_NAMES,
    )


def typed(df: DataFrame, keep=(), names=schema.VARIANT_FIELD_NAMES) -> DataFrame:
    """Convert the named variant fields of ``df``, keeping the ``keep`` columns first."""
    return df.select(*keep, *_typed_fields(names))


def typed_records(cohort: Cohort) -> DataFrame:
    """Every complete variant line of every valid manifest line, typed, before deduplication.

    Columns: ``manifest_line, line_no, var_dbID, var_uniqueID, pid, tot_aff`` and the 64 fields.
    """
    return typed(raw_records(cohort), keep=_RECORD_HEAD)


def vars_wide_all(cohort: Cohort) -> DataFrame:
    """The wide record table with all 64 fields: one row per ``var_dbID``, first line winning (T5)."""
    kept = first_wins(raw_records(cohort), ["var_dbID"])
    return typed(kept, keep=schema.RECORD_KEYS)


def vars_clustered(cohort: Cohort) -> DataFrame:
    """The rows of :func:`vars_wide_all`, placed and sorted for lookups by pedigree and gene.

    A record key starts with its pedigree, so a range of keys holds whole pedigrees or a part of
    one.  The rows move once, with their fields packed, and both deduplication and files follow those ranges.
    """
    lines = cohort.tagged("vars")
    if PACKED not in lines.columns:
        lines = lines.withColumn(PACKED, packed_fields())
    placed = lines.select(
        "manifest_line", "line_no", record_key("pid", "rec_id").alias("var_dbID"), site_key().alias("var_uniqueID"),
        "pid", "tot_aff", PACKED,
    ).repartitionByRange("var_dbID")
    kept = unpacked(first_wins(placed, ["var_dbID"]), schema.RECORD_KEYS)
    return typed(kept, keep=schema.RECORD_KEYS).sortWithinPartitions("pid", "gene")


def vars_wide(cohort: Cohort) -> DataFrame:
    """The wide record table projected to the columns the analyses use."""
    return vars_wide_all(cohort).select(*schema.RECORD_COLUMNS)


def vars_split(cohort: Cohort) -> DataFrame:
    """Split layout records: keys and the 21 record-level fields."""
    return _split_fields(vars_wide_all(cohort))


def vars_split_clustered(cohort: Cohort) -> DataFrame:
    """The rows of :func:`vars_split`, placed as :func:`vars_clustered` does."""
    return _split_fields(vars_clustered(cohort))


def _split_fields(records: DataFrame) -> DataFrame:
    return records.select(*schema.RECORD_KEYS, *schema.RECORD_FIELDS)


def vars_scores(cohort: Cohort) -> DataFrame:
    """Split layout site scores: the 43 site-level fields of every loaded line, not deduplicated."""
    return typed_records(cohort).select("var_uniqueID", *schema.SITE_FIELDS)


def sites(cohort: Cohort) -> DataFrame:
    """Normalized layout sites: one row per site key, the earliest line winning."""
    kept = first_wins(raw_records(cohort), ["var_uniqueID"])
    site_keyed = kept.drop("var_dbID").withColumnRenamed("var_uniqueID", "var_dbID")
    return typed(site_keyed, keep=("var_dbID",), names=schema.SITE_FIELDS)


def consequence(cohort: Cohort) -> DataFrame:
    """Normalized layout annotations: one row per site, gene, element and consequence.

    ``reg_id`` is compared as written: raw ``NA`` is exactly the converted NULL.
    """
    raw = raw_records(cohort).drop("var_dbID").withColumnRenamed("var_uniqueID", "var_dbID")
    kept = first_wins(raw, ["var_dbID", "gene", "reg_id", "consequence"])
    return typed(kept, keep=("var_dbID",), names=schema.CONSEQUENCE_COLUMNS[1:])


# ---------------------------------------------------------------- pairs

def comphet(cohort: Cohort) -> DataFrame:
    """One row per pedigree and pair id, first line winning, members as record keys."""
    lines = cohort.tagged("comphet").withColumn("var_dbID", record_key("pid", "rec_id"))
    kept = first_wins(lines, ["var_dbID"])
    return kept.select(
        "var_dbID", "pid", "tot_aff", "gene",
        record_key("pid", "v1").alias("v1"),
        record_key("pid", "v2").alias("v2"),
        to_long("num_aff").alias("num_aff"),
    )


def record_sites(cohort: Cohort) -> DataFrame:
    """Per variant file and record id: the site key of its last complete line."""
    lines = complete_lines(cohort.lines.vars, "vars").select(
        "source_file", "rec_id", "line_no", site_key().alias("site"),
    )
    return last_wins(lines, ["source_file", "rec_id"], ["line_no"]).select("source_file", "rec_id", "site")


def tagged_pair_lines(cohort: Cohort) -> DataFrame:
    """Complete comphet lines of valid manifest lines, with the line's variant file."""
    return cohort.tagged("comphet", extra=("variant_file",))


def resolve_pair_sites(cohort: Cohort) -> DataFrame:
    """Pair lines with both members resolved to site keys and the normalized pair key.

    Pairs with a member that has no complete line in the variant file are left out.
    """
    pairs = tagged_pair_lines(cohort)
    rs = record_sites(cohort)
    s1 = rs.select(F.col("source_file").alias("variant_file"), F.col("rec_id").alias("v1"),
                   F.col("site").alias("site1"))
    s2 = rs.select(F.col("source_file").alias("variant_file"), F.col("rec_id").alias("v2"),
                   F.col("site").alias("site2"))
    resolved = pairs.join(s1, ["variant_file", "v1"]).join(s2, ["variant_file", "v2"])
    return resolved.select(
        "manifest_line", "line_no", "pid", "gene", "site1", "site2",
        pair_key("gene", "site1", "site2").alias("pair_key"),
        to_long("num_aff").alias("num_aff"),
    )


def unknown_pair_members(cohort: Cohort) -> DataFrame:
    """Pair members (by role) whose record id has no complete line in the variant file."""
    pairs = tagged_pair_lines(cohort)
    roles = pairs.select(
        "manifest_line", "pid", "source_file", "line_no", "variant_file",
        F.inline(F.array(
            F.struct(F.lit("v1").alias("member"), F.col("v1").alias("rec_id")),
            F.struct(F.lit("v2").alias("member"), F.col("v2").alias("rec_id")),
        )),
    )
    known = complete_lines(cohort.lines.vars, "vars").select(
        F.col("source_file").alias("variant_file"), "rec_id",
    ).distinct()
    return roles.join(known, ["variant_file", "rec_id"], "left_anti").select(
        "manifest_line", "pid", "source_file", "line_no", "member", "rec_id",
    )


def comphet_members(cohort: Cohort) -> DataFrame:
    """Normalized layout pairs: one row per pair key and distinct member site."""
    resolved = resolve_pair_sites(cohort)
    return resolved.select(
        F.col("pair_key").alias("var_dbID"), "gene",
        F.explode(F.array("site1", "site2")).alias("single_var"),
    ).distinct()


def segregation(cohort: Cohort) -> DataFrame:
    """Normalized layout segregation: site counts and pair affected counts per pedigree.

    Within a manifest line, site rows come before pair rows; the first row per
    (pid, var_dbID) in that order wins.
    """
    zero = F.lit(0).cast("long")
    site_rows = typed_records(cohort).select(
        "pid", F.col("var_uniqueID").alias("var_dbID"),
        *schema.SEGREGATION_COUNTS,
        zero.alias("comphet_aff"),
        "manifest_line", F.lit(0).alias("_part"), "line_no",
    )
    pair_rows = resolve_pair_sites(cohort).select(
        "pid", F.col("pair_key").alias("var_dbID"),
        *[zero.alias(c) for c in schema.SEGREGATION_COUNTS],
        F.col("num_aff").alias("comphet_aff"),
        "manifest_line", F.lit(1).alias("_part"), "line_no",
    )
    rows = site_rows.unionByName(pair_rows)
    kept = first_wins(rows, ["pid", "var_dbID"], ["manifest_line", "_part", "line_no"])
    return kept.select("pid", "var_dbID", *schema.SEGREGATION_COUNTS, "comphet_aff")


# ---------------------------------------------------------------- genotypes

def genos(cohort: Cohort) -> DataFrame:
    """Long-form genotypes: one row per site and sample, the first line winning.

    The i-th GT column pairs with the i-th GQ column, whatever sample the latter names.
    Lines whose genotype block is not as wide as their file's header give no genotypes.  The lines
    of a site are brought together before they become one row per sample, which take far more room.
    """
    lines = cohort.tagged("vars").select(
        "source_file", "manifest_line", "line_no", "pid", site_key().alias("var_uniqueID"), "genotypes",
    )
    slots = header_slots_by_position(cohort.lines.headers)
    joined = lines.join(slots.select("source_file", "header_width"), "source_file").where(
        F.size("genotypes") == F.col("header_width")
    ).drop("header_width").repartition("var_uniqueID")
    long_form = unpivot_genotypes(
        joined, slots.select("source_file", "slots"),
        keep=["manifest_line", "line_no", "pid", "var_uniqueID"],
    )
    kept = first_wins(long_form, ["var_uniqueID", "sampleID"], ["manifest_line", "line_no", "slot"])
    return kept.select("var_uniqueID", "sampleID", "pid", "GT", "GQ")


def record_genotypes(cohort: Cohort, records: DataFrame) -> DataFrame:
    """``var_dbID, sampleID, GT`` from the own line of each record that ``records`` names by ``var_dbID``.

    Lines whose genotypes are not as many as their header's columns have none.
    """
    lines = cohort.tagged("vars").select(
        "source_file", "manifest_line", "line_no", record_key("pid", "rec_id").alias("var_dbID"), "genotypes",
    ).join(records.select("var_dbID").distinct(), "var_dbID", "left_semi")
    slots = header_slots_by_position(cohort.lines.headers)
    whole = first_wins(lines, ["var_dbID"]).join(slots.select("source_file", "header_width"), "source_file").where(
        F.size("genotypes") == F.col("header_width"))
    return unpivot_genotypes(whole.drop("header_width"), slots.select("source_file", "slots"), keep=["var_dbID"]).select(
        "var_dbID", "sampleID", "GT")


def unpivot_lines(cohort: Cohort) -> DataFrame:
    """One row per complete variant line and header sample, before deduplication.

    GT and GQ pair by position, as the header scan resolves them.
    """
    lines = cohort.tagged("vars").select(
        "source_file", "manifest_line", "line_no", "pid", site_key().alias("var_uniqueID"), "genotypes",
    )
    slots = header_slots_by_position(cohort.lines.headers).select("source_file", "slots")
    long_form = unpivot_genotypes(
        lines, slots, keep=["manifest_line", "pid", "source_file", "line_no", "var_uniqueID"],
    )
    return long_form.select(
        "manifest_line", "pid", "source_file", "line_no", "var_uniqueID", "sampleID", "GT", "GQ",
    )
