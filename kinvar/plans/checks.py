"""Data-quality reports on a cohort load.

They surface what the load's rules silently decide: which duplicate line lost
to first-wins, which keys merge different variants, which sample ids collide,
which manifest lines disagree and which files do not match their PED file.
All are aggregations or joins; hot keys (a gene in every pedigree, a generic
sample id) are handled by partial aggregation before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinvar import schema
from kinvar.functions.convert import ascii_lower, convert, to_long
from kinvar.functions.keys import record_key, site_key
from kinvar.operators.dedup import first_wins, later_rows
from kinvar.plans import tables
from kinvar.sources.cohort import Cohort
from kinvar.sources.headers import header_slots_by_position
from kinvar.sources.lines import LineTables, complete_lines, data_lines, fields_present, short_lines
from kinvar.sources.manifest import all_manifest_files


def _differs(c: str) -> Column:
    """Within a group: the values differ, a NULL counting as its own value."""
    n_null = F.count(F.lit(1)) - F.count(F.col(c))
    has_two_values = F.min(c) != F.max(c)
    mixed_null = (n_null > 0) & (F.count(F.col(c)) > 0)
    return F.coalesce(has_two_values, F.lit(False)) | mixed_null


def manifest_conflicts(manifest: DataFrame) -> DataFrame:
    """Pedigrees on two or more manifest lines (valid or not), and whether the lines disagree."""
    files_differ = reduce(lambda a, b: a | b, [_differs(c) for c in schema.MANIFEST_FILE_COLUMNS])
    return (
        manifest.groupBy("pedigree")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("manifest_line").alias("first_line"),
            (_differs("n_all_samples") | _differs("n_affected_samples")).alias("counts_differ"),
            files_differ.alias("files_differ"),
        )
        .where(F.col("n_lines") >= 2)
    )


def ped_pid_mismatch(cohort: Cohort) -> DataFrame:
    """PED lines whose pid differs from the manifest pedigree naming the file."""
    ped = cohort.tagged("ped", pid_as="pedigree")
    return ped.where(F.col("pid") != F.col("pedigree")).select(
        "manifest_line", "pedigree", "line_no", "pid",
        (ascii_lower("pid") == ascii_lower("pedigree")).alias("same_ignoring_case"),
    )


def site_key_collisions(records: DataFrame) -> DataFrame:
    """Site keys whose records describe more than one (end, var_type) variant."""
    variants = records.select("var_uniqueID", "pid", F.struct("end", "var_type").alias("_variant"))
    return (
        variants.groupBy("var_uniqueID")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.countDistinct("_variant").alias("n_variants"),
            F.countDistinct("pid").alias("n_pedigrees"),
        )
        .where(F.col("n_variants") > 1)
    )


def sample_id_collisions(samples_ordered: DataFrame) -> DataFrame:
    """Sample ids used by more than one pedigree, with the pedigree whose genotypes are kept."""
    return (
        samples_ordered.groupBy("sample_id")
        .agg(
            F.countDistinct("pid").alias("n_pedigrees"),
            F.min_by("pid", F.struct("manifest_line", "line_no")).alias("first_pid"),
        )
        .where(F.col("n_pedigrees") > 1)
    )


def record_key_conflicts(typed_records: DataFrame) -> DataFrame:
    """Variant lines dropped by first-wins, with the kept line and whether the content differs."""
    content = F.struct(*schema.VARIANT_FIELD_NAMES)
    with_content = typed_records.select("var_dbID", "manifest_line", "line_no", content.alias("_content"))
    dropped = later_rows(with_content, ["var_dbID"], kept=["line_no", "_content"])
    return dropped.select(
        "var_dbID", "manifest_line", "line_no",
        F.col("kept_line_no"),
        F.col("_content").eqNullSafe(F.col("kept__content")).alias("same_content"),
    )


def gene_annotation_conflicts(cohort: Cohort) -> DataFrame:
    """Genes whose gene-level scores differ between gene files."""
    lines = cohort.tagged("genes").select(
        "gene", "pid",
        F.struct(*[convert(c, kind).alias(c) for c, kind in schema.GENE_SCORES]).alias("_scores"),
    )
    return (
        lines.groupBy("gene")
        .agg(
            F.countDistinct("_scores").alias("n_versions"),
            F.countDistinct("pid").alias("n_pedigrees"),
        )
        .where(F.col("n_versions") > 1)
    )


def genotype_header_check(cohort: Cohort) -> DataFrame:
    """Each valid manifest line's variant-file header against its PED samples."""
    files = cohort.manifest.select("manifest_line", "pid", "variant_file", "pedigree_file")
    slots = header_slots_by_position(cohort.lines.headers).select(
        F.col("source_file").alias("variant_file"), "slots", "n_samples", "n_gq",
    )
    per_line = files.join(slots, "variant_file", "left")

    header_samples = per_line.select(
        "manifest_line", F.explode(F.col("slots")["sample"]).alias("sample"),
    ).distinct()
    ped_samples = (
        complete_lines(cohort.lines.ped, "ped")
        .select(F.col("source_file").alias("pedigree_file"), F.col("sample_id").alias("sample"))
        .join(files.select("manifest_line", "pedigree_file"), "pedigree_file")
        .select("manifest_line", "sample")
        .distinct()
    )
    missing_in_ped = (
        header_samples.join(ped_samples, ["manifest_line", "sample"], "left_anti")
        .groupBy("manifest_line").agg(F.count(F.lit(1)).alias("missing_in_ped"))
    )
    missing_in_header = (
        ped_samples.join(header_samples, ["manifest_line", "sample"], "left_anti")
        .groupBy("manifest_line").agg(F.count(F.lit(1)).alias("missing_in_header"))
    )
    has_header = F.col("slots").isNotNull()
    pairs_match = (
        has_header
        & (F.col("n_samples") == F.col("n_gq"))
        & F.forall(F.col("slots"), lambda s: s["name_match"])
    )
    zero = F.lit(0).cast("long")
    return (
        per_line.join(missing_in_ped, "manifest_line", "left")
        .join(missing_in_header, "manifest_line", "left")
        .select(
            "manifest_line", "pid", "variant_file",
            has_header.alias("has_header"),
            F.when(has_header, F.col("n_samples")).otherwise(zero).alias("n_gt"),
            F.when(has_header, F.col("n_gq")).otherwise(zero).alias("n_gq"),
            F.coalesce(pairs_match, F.lit(False)).alias("pairs_match"),
            F.when(has_header, F.coalesce("missing_in_ped", zero)).otherwise(zero).alias("missing_in_ped"),
            F.when(has_header, F.coalesce("missing_in_header", zero)).otherwise(zero).alias("missing_in_header"),
        )
    )


def load_counts(lines: LineTables) -> DataFrame:
    """Data lines read from each file of each valid manifest line, before deduplication.

    Lines are counted once per file (a partial aggregation on the path), then the
    small per-file counts are joined to the manifest lines; a file without lines
    counts 0.
    """
    cohort = Cohort(lines)
    per_file = None
    for kind in schema.FILE_KINDS:
        counted = (
            data_lines(lines.of_kind(kind), kind)
            .groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines"))
            .withColumn("file_kind", F.lit(kind))
        )
        per_file = counted if per_file is None else per_file.unionByName(counted)
    wanted = all_manifest_files(cohort.manifest)
    return wanted.join(per_file, ["file_kind", "source_file"], "left").select(
        "manifest_line", "pid", "file_kind",
        F.coalesce("n_lines", F.lit(0).cast("long")).alias("n_lines"),
    )


def quarantine_short_lines(lines: LineTables) -> DataFrame:
    """Data lines of any line table missing a field, with how many fields they have."""
    out = None
    for kind in schema.FILE_KINDS:
        df = lines.of_kind(kind)
        short = short_lines(df, kind).select(
            F.lit(kind).alias("file_kind"), "source_file", "line_no", fields_present(df).alias("n_present"),
        )
        out = short if out is None else out.unionByName(short)
    return out


def typed_variant_records(cohort: Cohort) -> DataFrame:
    """Every complete variant line typed, with keys and load position (no deduplication)."""
    return tables.typed_records(cohort).select("manifest_line", "line_no", *schema.RECORD_COLUMNS)


def quarantine_short_lines_of(lines: LineTables) -> DataFrame:
    """Short lines of the files the valid manifest lines name (for loading part of a manifest)."""
    named = all_manifest_files(Cohort(lines).manifest).select("file_kind", "source_file").distinct()
    return quarantine_short_lines(lines).join(named, ["file_kind", "source_file"], "left_semi")


def segregation_recount(cohort: Cohort) -> DataFrame:
    """Carrier counts recomputed from genotypes and PED status, beside the upstream counts.

    Per wide record: heterozygous (GT 1) and homozygous (GT 2) affected (PED 2) and unaffected
    (PED 1) samples among the genotypes of the record's own line, so that equal sample names in
    two pedigrees never mix.  ``agrees`` is true when all four equal the counts the inheritance
    tests use.  A line whose genotypes are not as many as its header's columns gets zero counts.
    """
    upstream = ["het_aff", "hom_aff", "het_unaff", "hom_unaff"]
    lines = cohort.tagged("vars").select(
        "manifest_line", "line_no", "pid", record_key("pid", "rec_id").alias("var_dbID"), "gene",
        site_key().alias("var_uniqueID"), *upstream, "genotypes")
    records = first_wins(lines, ["var_dbID"]).withColumns({c: to_long(c) for c in upstream})
    # Where the affected and the unaffected samples stand is resolved once per file.
    status = tables.samples(cohort).select("pid", F.col("sample_id").alias("sample"), "affected")
    slots = header_slots_by_position(cohort.lines.headers).select("source_file", "header_width", F.inline("slots"))
    places = (
        cohort.files("vars").select("manifest_line", "source_file", "pid").join(slots, "source_file")
        .groupBy("manifest_line", "pid", "header_width", "sample").agg(F.min("gt_pos").cast("int").alias("at"))
        .join(status, ["pid", "sample"], "left")
        .groupBy("manifest_line", "header_width").agg(
            F.count(F.lit(1)).alias("n_samples"),
            F.collect_list(F.when(F.col("affected") == 2, F.col("at"))).alias("aff"),
            F.collect_list(F.when(F.col("affected") == 1, F.col("at"))).alias("unaff"))
    )
    whole = F.coalesce(F.size("genotypes") == F.col("header_width"), F.lit(False))

    def carriers(places_of: str, genotype: int) -> Column:
        found = F.filter(places_of, lambda at: to_long(F.get("genotypes", at)) == genotype)
        return F.when(whole, F.size(found)).otherwise(0).cast("long")

    counts = {"n_genotyped": F.when(whole, F.col("n_samples")).otherwise(0).cast("long")}
    for name in upstream:
        kind, places_of = name.split("_")
        counts[f"{name}_gt"] = carriers(places_of, 1 if kind == "het" else 2)
    counted = records.join(places, "manifest_line", "left").select(
        "var_dbID", "pid", "gene", "var_uniqueID", *upstream, *[count.alias(name) for name, count in counts.items()])
    agrees = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"{c}_gt")) for c in upstream])
    return counted.withColumn("agrees", agrees)
