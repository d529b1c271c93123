"""Dense 1-based ordinals over a large ordered column without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead rows are grouped into fixed-width buckets of the ordering value: each
bucket holds at most ``bucket_width`` distinct values, so its window is bounded,
and the bucket offsets come from a running sum over the per-bucket counts, a
table ``bucket_width`` times smaller than the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16


def dense_ordinal(df: DataFrame, order_col: str, out_col: str,
                  bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``out_col`` = 1-based rank of ``order_col`` (unique, non-NULL integers)."""
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width))
    with_bucket = df.withColumn("_ord_bucket", bucket)
    counts = with_bucket.groupBy("_ord_bucket").agg(F.count(F.lit(1)).alias("_ord_n"))
    running = Window.orderBy("_ord_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_ord_bucket",
        F.coalesce(F.sum("_ord_n").over(running), F.lit(0)).alias("_ord_offset"),
    )
    within = Window.partitionBy("_ord_bucket").orderBy(order_col)
    return (
        with_bucket.join(offsets, "_ord_bucket")
        .withColumn(out_col, F.col("_ord_offset") + F.row_number().over(within))
        .drop("_ord_bucket", "_ord_offset")
    )
