"""Statistics over all families of a cohort: site frequencies, shared structural variants, gene burden."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinvar.functions import predicates as P
from kinvar.functions.convert import convert, to_long
from kinvar.functions.keys import site_key
from kinvar.plans import analyses
from kinvar.plans.reports import stored_candidates
from kinvar.plans.revise import change_records
from kinvar.session import scratch_path
from kinvar.sources.cohort import Cohort
from kinvar.sources.store import read_table, stored_table

BREAKPOINT_TYPES = ("DEL", "DUP", "INS", "INV", "DEL:MEI")


# ---------------------------------------------------------------- frequencies

def recount_cohort_frequencies(cohort: Cohort) -> DataFrame:
    """How common each site is among the cohort's persons, counted from genotypes.

    Persons are the samples in the variant file of each pedigree's first valid manifest line.  A
    site takes a pedigree's genotypes from the first line there that is as wide as the file's
    header.  Persons of a pedigree without the site do not carry it; those whose genotype is not 0,
    1 or 2 are missing.  Returns ``var_uniqueID, n_het, n_hom, n_missing, af, stored_af``, where
    ``stored_af`` is the frequency that the site's first line states.

    Each line is reduced to three counts before anything is shuffled.
    """
    names = F.transform("genotype_columns", lambda name, i: F.struct(name.alias("name"), i.alias("at")))
    first_columns = F.filter(names, lambda c: c["name"].startswith("GT_") & (
        F.array_position("genotype_columns", c["name"]) == c["at"] + 1))
    headers = cohort.lines.headers.select(
        "source_file", F.size("genotype_columns").alias("width"), F.transform(first_columns, lambda c: c["at"]).alias("places"))
    counted = cohort.first_lines().files("vars").join(headers, "source_file", "left").select(
        F.col("manifest_line").alias("counted_line"), "width", "places", F.coalesce(F.size("places"), F.lit(0)).alias("n_persons"))
    persons = counted.agg(F.coalesce(F.sum("n_persons"), F.lit(0))).scalar()

    calls = F.transform("places", lambda at: to_long(F.get("genotypes", at)))

    def carriers(gt: int) -> Column:
        return F.size(F.filter(calls, lambda call: call == gt))

    lines = cohort.tagged("vars").select(
        "manifest_line", "line_no", "pid", site_key().alias("var_uniqueID"), "cohort_af", "genotypes")
    tagged = lines.join(counted, F.col("manifest_line") == F.col("counted_line"), "left").select(
        "pid", "var_uniqueID", F.struct("manifest_line", "line_no", "cohort_af").alias("stated"), "counted_line", "n_persons",
        F.when(F.size("genotypes") == F.col("width"), F.struct(
            "line_no", carriers(1).alias("het"), carriers(2).alias("hom"), carriers(0).alias("none"))).alias("counts"))
    by_pedigree = tagged.groupBy("var_uniqueID", "pid").agg(
        F.min("stated").alias("stated"), F.min("counts").alias("counts"), F.max("n_persons").alias("n_persons"))
    het, hom = F.coalesce("counts.het", F.lit(0)), F.coalesce("counts.hom", F.lit(0))
    called = het + hom + F.coalesce("counts.none", F.lit(0))
    by_site = by_pedigree.groupBy("var_uniqueID").agg(
        F.min("stated").alias("stated"), F.count("n_persons").alias("n_counted"), F.sum(het).alias("n_het"),
        F.sum(hom).alias("n_hom"), F.sum(F.col("n_persons") - called).alias("n_missing"))
    return by_site.where("n_counted > 0").withColumn("cohort_af", F.col("stated.cohort_af")).select(
        "var_uniqueID", "n_het", "n_hom", "n_missing",
        F.try_divide(F.col("n_het") + 2 * F.col("n_hom"), 2 * (persons - F.col("n_missing"))).alias("af"),
        convert("cohort_af", "double").alias("stored_af"))


def update_cohort_frequencies(spark: SparkSession, cohort: Cohort, store: str, subsets: str) -> DataFrame:
    """Let the recounted frequencies replace the stated ones in a wide store; returns the recount.

    Records at sites that were not counted keep theirs.  ``rare_vars`` and ``comphet_rare`` are
    written anew under ``subsets``.  The updated tables take effect together, as revisions do.
    """
    recount = stored_table(recount_cohort_frequencies(cohort), scratch_path(spark, "recount"), "frequencies")
    fresh = recount.select(
        "var_uniqueID", F.col("af").alias("cohort_af"), F.col("n_het").alias("cohort_het"), F.col("n_hom").alias("cohort_hom"))
    records = read_table(spark, store, "vars").select("var_dbID", "var_uniqueID")
    change_records(spark, store, records.join(fresh, "var_uniqueID").drop("var_uniqueID"))
    stored_candidates(analyses.WideTables.from_store(spark, store), subsets)
    return recount


# ---------------------------------------------------------------- structural variants

def match_structural_variants(records: DataFrame, family: DataFrame) -> DataFrame:
    """How many pedigrees share each structural variant, whose breakpoints may differ between calls.

    Two variants of one type match if what they share is at least half of each.  Returns ``chr,
    start, end, var_type, n_same`` (pedigrees with these breakpoints), ``n_matching`` (with any
    matching variant) and ``share`` of all pedigrees.

    Matching variants differ in length by at most a factor of two and start at most half a length
    apart.  So each variant is filed once, by the power of two below its length and the multiple of
    it at or before its start, and looks only into the few places where a match can be.
    """
    variant = ["chr", "start", "end", "var_type"]
    carried = records.where(
        F.col("var_type").isin(*BREAKPOINT_TYPES) & F.col("chr").isNotNull() & (F.col("end") >= F.col("start"))
    ).select(*variant, "pid").distinct()
    length = F.col("end") - F.col("start") + 1
    scale = F.length(F.bin(length)) - 1
    filed = carried.select(
        "chr", "var_type", "pid", F.col("start").alias("other_start"), F.col("end").alias("other_end"),
        scale.alias("scale"), F.expr("shiftright(start, length(bin(end - start + 1)) - 1)").alias("place"))
    places = """explode(flatten(transform(sequence(greatest(scale - 1, 0), scale + 1), s -> transform(
        sequence(shiftright(start - shiftleft(1L, s), s), shiftright(start + shiftleft(1L, scale), s)),
        p -> struct(s AS scale, p AS place)))))"""
    looking = carried.select(*variant).distinct().withColumn("scale", scale).withColumn("at", F.expr(places)).select(
        *variant, "at.scale", "at.place")
    shared = F.least("end", "other_end") - F.greatest("start", "other_start") + 1
    other_length = F.col("other_end") - F.col("other_start") + 1
    same = (F.col("start") == F.col("other_start")) & (F.col("end") == F.col("other_end"))
    met = looking.join(filed, ["chr", "var_type", "scale", "place"]).where(2 * shared >= F.greatest(length, other_length))
    # One row a variant and pedigree first, so that neither a common variant nor a large family gathers in one task.
    by_pedigree = met.groupBy(*variant, "pid").agg(F.max(same.cast("int")).alias("same"))
    pedigrees = family.agg(F.count(F.lit(1))).scalar()
    return by_pedigree.groupBy(*variant).agg(
        F.sum("same").alias("n_same"), F.count(F.lit(1)).alias("n_matching"),
    ).withColumn("share", F.col("n_matching") / pedigrees)


# ---------------------------------------------------------------- gene burden

def _upper_tail(in_group: int, carriers: int, group: int, everyone: int) -> float:
    """The probability that at least ``in_group`` of the carriers are in the group, by the hypergeometric distribution."""
    least, most = max(0, carriers + group - everyone), min(carriers, group)
    if in_group <= least:
        return 1.0

    def log_ways(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    first = log_ways(group, in_group) + log_ways(everyone - group, carriers - in_group) - log_ways(everyone, carriers)
    k = np.arange(in_group, most, dtype=float)
    steps = np.log((group - k) * (carriers - k) / ((k + 1) * (everyone - group - carriers + k + 1)))
    return min(1.0, float(np.exp(first + np.append(0.0, np.cumsum(steps))).sum()))


def study_group_gene_burden(candidates: DataFrame, family: DataFrame, group: Column | None = None) -> DataFrame:
    """Genes in which a study group's pedigrees have candidates more often than all others.

    ``candidates`` has one or more rows per ``pid`` and ``gene``; ``group`` tells from ``pid`` who belongs
    to the study group, by default pedigrees whose id contains VHL.  Returns ``gene, n_group, n_others``,
    ``p_value`` of the one-sided Fisher exact test and ``q_value`` after Benjamini-Hochberg adjustment.

    Genes with equal counts share their values, so the test and the ranking run once for each
    distinct pair of counts, of which there are few however many genes and pedigrees there are.
    """
    in_group = F.coalesce(P.pedigree_contains("VHL") if group is None else group, F.lit(False))
    sizes = family.agg(F.count_if(in_group).alias("group_size"), F.count(F.lit(1)).alias("everyone"))
    counts = ["n_group", "n_others"]
    genes = candidates.select("pid", "gene").distinct().groupBy("gene").agg(
        F.count_if(in_group).alias("n_group"), F.count_if(~in_group).alias("n_others"))
    distinct = genes.groupBy(*counts).agg(F.count(F.lit(1)).alias("n_genes")).select(
        *counts, "n_genes", sizes.select("group_size").scalar().alias("group_size"), sizes.select("everyone").scalar().alias("everyone"))

    def tested(batches):
        for batch in batches:
            rows = zip(batch["n_group"], batch["n_others"], batch["group_size"], batch["everyone"], strict=True)
            p_values = [_upper_tail(a, a + b, size, everyone) for a, b, size, everyone in rows]
            yield pd.DataFrame({**{c: batch[c] for c in (*counts, "n_genes")}, "p_value": p_values})

    p_values = distinct.mapInPandas(tested, "n_group long, n_others long, n_genes long, p_value double")
    at_most = F.sum("n_genes").over(Window.orderBy("p_value"))
    raised = p_values.withColumn("raised", F.col("p_value") * F.sum("n_genes").over(Window.partitionBy()) / at_most)
    adjusted = raised.withColumn("q_value", F.least(F.lit(1.0), F.min("raised").over(Window.orderBy(F.desc("p_value")))))
    return genes.join(adjusted.select(*counts, "p_value", "q_value"), counts).select("gene", *counts, "p_value", "q_value")
