"""Children with both parents, and what the genotypes of the three say.

A pedigree's persons come from the PED file of its first valid manifest line.  Where child,
father and mother stand in a variant file is resolved once per file; each line then gives
their three genotypes directly, without a row per sample.  Genotypes come from the line
itself, so equal sample names in two pedigrees never mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinvar.functions.convert import convert, to_long
from kinvar.functions.keys import record_key, site_key
from kinvar.functions.predicates import is_rare
from kinvar.operators.dedup import first_wins
from kinvar.session import scratch_path
from kinvar.sources.cohort import Cohort
from kinvar.sources.store import stored_table

AUTOSOMES = [f"chr{n}" for n in range(1, 23)]


def trios(cohort: Cohort) -> DataFrame:
    """``pid, child_id, father_id, mother_id, affected`` for every person whose parents are both in the PED file.

    ``pid`` is the manifest's; the first line of a repeated sample counts.
    """
    lines = cohort.first_lines().tagged("ped", pid_as="pedigree")
    people = first_wins(lines, ["pedigree", "sample_id"], ["line_no"]).select(
        F.col("pedigree").alias("pid"), "sample_id", "father_id", "mother_id", to_long("affected").alias("affected"))
    children = people
    for parent in ("father_id", "mother_id"):
        known = people.select("pid", F.col("sample_id").alias(parent))
        children = children.join(known, ["pid", parent], "left_semi")
    return children.select("pid", F.col("sample_id").alias("child_id"), "father_id", "mother_id", "affected")


def with_trio_genotypes(lines: DataFrame, cohort: Cohort, children: DataFrame) -> DataFrame:
    """``lines`` with an array ``calls`` in place of ``genotypes``: child, father and mother of each trio.

    ``lines`` has ``manifest_line``, ``source_file``, ``pid`` and ``genotypes``.  Lines whose genotypes are
    not as many as the header's columns are left out, as are those of pedigrees without a trio.
    """
    headers = cohort.lines.headers

    def place(person: str) -> Column:
        return F.array_position("genotype_columns", F.concat(F.lit("GT_"), person)).cast("int")

    places = (
        cohort.files("vars").select("manifest_line", "source_file", "pid")
        .join(children, "pid").join(headers, "source_file")
        .groupBy("manifest_line", F.size("genotype_columns").alias("width")).agg(F.collect_list(F.struct(
            "child_id", place("child_id").alias("child"), place("father_id").alias("father"),
            place("mother_id").alias("mother"))).alias("trios"))
    )

    def call(at: Column) -> Column:
        return to_long(F.get("genotypes", at - 1))

    calls = F.transform("trios", lambda trio: F.struct(
        trio["child_id"].alias("child_id"), call(trio["child"]).alias("child"),
        call(trio["father"]).alias("father"), call(trio["mother"]).alias("mother")))
    return lines.join(places, "manifest_line").where(F.size("genotypes") == F.col("width")).select(
        *[c for c in lines.columns if c != "genotypes"], calls.alias("calls"))


def discover_comphet(cohort: Cohort) -> DataFrame:
    """Pairs of rare records in one gene that an affected child inherited one from each parent.

    The child is heterozygous for both, and each parent carries the one that the other lacks.
    Returns ``pid, gene, v1, v2, num_aff``, where ``num_aff`` counts such children.  Each child's
    records are split by the parent they come from, and only the two sides are joined, so no row
    is made for records that form no pair.
    """
    raw = cohort.tagged("vars").select(
        "manifest_line", "line_no", "source_file", "pid", record_key("pid", "rec_id").alias("var_dbID"), "gene",
        "max_pop_af", "cohort_af", "genotypes")
    frequencies = {name: convert(name, "double") for name in ("max_pop_af", "cohort_af")}
    rare = first_wins(raw, ["var_dbID"]).withColumns(frequencies).where(is_rare())
    affected = trios(cohort).where(F.col("affected") == 2)
    called = with_trio_genotypes(rare, cohort, affected).select("pid", "gene", "var_dbID", F.inline("calls"))
    from_father = (F.col("father") > 0) & (F.col("father") <= 2) & (F.col("mother") == 0)
    from_mother = (F.col("mother") > 0) & (F.col("mother") <= 2) & (F.col("father") == 0)
    inherited = called.where((F.col("child") == 1) & (from_father | from_mother)).select(
        "pid", "gene", "child_id", "var_dbID", (F.col("father") > 0).alias("paternal"))
    spark = cohort.manifest.sparkSession
    inherited = stored_table(inherited, scratch_path(spark, "inherited"), "records")
    shared = ["pid", "gene", "child_id"]
    paternal = inherited.where("paternal").select(*shared, F.col("var_dbID").alias("one"))
    maternal = inherited.where("NOT paternal").select(*shared, F.col("var_dbID").alias("other"))
    return paternal.join(maternal, shared).groupBy(
        "pid", "gene", F.least("one", "other").alias("v1"), F.greatest("one", "other").alias("v2"),
    ).agg(F.count(F.lit(1)).alias("num_aff"))


def trio_mendelian_errors(cohort: Cohort) -> DataFrame:
    """Per child with both parents, the autosomal sites whose genotype the parents cannot have passed on.

    A site takes the genotypes of its first line; sites where one of the three has no call do not
    count.  A high ``error_rate`` points to swapped samples or wrong parents.
    """
    first = cohort.first_lines()
    children = trios(cohort)
    lines = first.tagged("vars").where(F.col("chr").isin(AUTOSOMES)).select(
        "manifest_line", "line_no", "source_file", "pid", site_key().alias("site"), "genotypes")
    sites = first_wins(with_trio_genotypes(lines, first, children), ["pid", "site"], ["line_no"])
    calls = sites.select("pid", F.inline("calls"))
    for person in ("child", "father", "mother"):
        calls = calls.where(F.col(person).between(0, 2))
    fewest, most = F.least("father", "mother"), F.greatest("father", "mother")
    impossible = (
        ((F.col("child") == 0) & (most == 2))
        | ((F.col("child") == 1) & (fewest == most) & (most != 1))
        | ((F.col("child") == 2) & (fewest == 0))
    )
    counts = calls.groupBy("pid", "child_id").agg(
        F.count(F.lit(1)).alias("n_sites"), F.count_if(impossible).alias("n_errors"))
    zero = F.lit(0).cast("long")
    found = children.join(counts, ["pid", "child_id"], "left").withColumns(
        {"n_sites": F.coalesce("n_sites", zero), "n_errors": F.coalesce("n_errors", zero)})
    return found.select("pid", "child_id", "father_id", "mother_id", "n_sites", "n_errors",
                        F.when(F.col("n_sites") > 0, F.col("n_errors") / F.col("n_sites")).alias("error_rate"))
