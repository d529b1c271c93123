"""Reanalysis of stored families with the newest annotation known for each site.

Annotation sources improve over the years, but a stored record keeps the scores and frequencies of
the day its family was submitted.  A later submission of another family may carry newer ones for
the same site.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinvar import schema
from kinvar.operators.dedup import last_wins
from kinvar.plans import tables
from kinvar.plans.reports import REPORTS, latest_version, read_report, refresh_reports
from kinvar.plans.revise import change_records
from kinvar.session import scratch_path
from kinvar.sources.cohort import Cohort
from kinvar.sources.store import read_table, stored_table

SITE = ("chr", "start", "end", "ref", "alt")


def newest_annotations(cohort: Cohort) -> DataFrame:
    """One row per site with its site-level fields from the line received last.

    Ties go to the highest manifest line, then to the first line of its file.
    """
    received = cohort.lines.manifest.select("manifest_line", "received_at")
    lines = tables.typed_records(cohort).select("manifest_line", "line_no", *schema.SITE_FIELDS).join(received, "manifest_line")
    return last_wins(lines, SITE, ["received_at", "manifest_line", -F.col("line_no")]).select(*schema.SITE_FIELDS)


def _candidate_genes(spark: SparkSession, reports_dir: str) -> DataFrame:
    version = latest_version(spark, reports_dir)
    return reduce(DataFrame.union, [
        read_report(spark, reports_dir, name, version).select(F.lit(name).alias("report"), "pid", "gene").distinct()
        for name in REPORTS])


def reanalyse(spark: SparkSession, cohort: Cohort, store: str, reports_dir: str, export_dir: str) -> DataFrame:
    """Update a wide store and its reports to the newest annotations; returns what changed.

    One row per ``report, pid, gene`` that has rows only after the update (``change`` is
    ``gained``) or only before it (``lost``).  Reports are computed again for the pedigrees whose
    records changed.  Without newer annotations nothing is written and no row returned.
    """
    work = scratch_path(spark, "reanalyse")
    newest = stored_table(newest_annotations(cohort), work, "annotations")
    known = newest.select(*[F.col(c).alias(f"newest_{c}") for c in SITE], F.struct(*schema.SITE_FIELDS).alias("newest"))
    records = read_table(spark, store, "vars")
    same_site = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"newest_{c}")) for c in SITE])
    own = F.struct(*schema.SITE_FIELDS)
    changes = stored_table(
        records.select("var_dbID", *schema.SITE_FIELDS).join(known, same_site)
        .where(~F.col("newest").eqNullSafe(own)).select("var_dbID", "newest.*"), work, "changes")
    before = _candidate_genes(spark, reports_dir)
    if not changes.isEmpty():
        change_records(spark, store, changes)
    refresh_reports(spark, store, reports_dir, export_dir)
    after = _candidate_genes(spark, reports_dir)
    both = before.withColumn("change", F.lit("lost")).union(after.withColumn("change", F.lit("gained")))
    return both.groupBy("report", "pid", "gene").agg(
        F.min("change").alias("change"), F.count(F.lit(1)).alias("times")).where("times = 1").drop("times")
