"""GADO gene ranking to per-pedigree percentiles.

For one ranking file, ``N`` is its number of data lines (repeated genes
included), a gene's rank is the one on its last line, and its percentile is
``1 - rank / N`` rounded as ``%.3f``.  This is not ``percent_rank``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinvar.functions.convert import printf_3f, to_long
from kinvar.operators.dedup import last_wins


def gado_percentile(tagged_gado: DataFrame) -> DataFrame:
    """Percentile of each ranked gene per manifest line.

    ``tagged_gado`` holds the non-comment GADO lines of each manifest line's file
    (``manifest_line``, ``pid``, ``line_no``, ``gene``, ``rank``).  Returns
    ``manifest_line, pid, gene, rank, n_lines, gado_perc``.
    """
    # N per ranking file comes from a partial aggregation (one row per manifest line),
    # so a very large file is never gathered into one task.
    n_lines = tagged_gado.groupBy("manifest_line").agg(F.count(F.lit(1)).alias("n_lines"))
    last = last_wins(tagged_gado.select("manifest_line", "pid", "gene", "line_no", "rank"),
                     ["manifest_line", "gene"], ["line_no"]).join(n_lines, "manifest_line")
    rank = to_long("rank")
    return last.select(
        "manifest_line",
        "pid",
        "gene",
        rank.alias("rank"),
        "n_lines",
        printf_3f(F.lit(1.0) - rank / F.col("n_lines")).alias("gado_perc"),
    )
