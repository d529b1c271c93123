"""Asking a loaded store questions in SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from kinvar.plans import analyses
from kinvar.plans.layouts import TABLES
from kinvar.sources.store import register_views


def open_store(spark: SparkSession, store: str) -> SparkSession:
    """A session of its own that offers the tables of ``store`` as views under their names.

    A wide store also offers ``rare_vars`` and ``comphet_rare``.  The views read the stored files
    when a query needs them, never the lines they were loaded from.
    """
    session = spark.newSession()
    found = register_views(session, store, TABLES)
    if {"vars", "comphet"} <= set(found) and "max_pop_af" in session.table("vars").columns:
        rare = analyses.rare_vars(session.table("vars"))
        rare.createOrReplaceTempView("rare_vars")
        if "v1" in session.table("comphet").columns:
            analyses.comphet_rare(session.table("comphet"), rare).createOrReplaceTempView("comphet_rare")
    return session
