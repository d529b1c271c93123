"""Exact duplicates by distributed most-significant-digit radix partitioning.

All documents start in one bucket.  Each level takes the next bytes of every open
document as its digit and splits each bucket by it.  A document alone in its new bucket
is settled as unique, and documents whose text has ended there are settled as equal,
since every byte before was equal too.  Only the others go on, with a longer digit, so
the number of levels grows with the logarithm of the longest shared text.  Bucket sizes
come from a count that combines before its shuffle, and members find their bucket by an
equi-join that adaptive execution can split, so no task holds a whole group of copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinvar.llm.common import stored, text_of

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 64
LONGEST_DIGIT_BYTES = 1 << 24

# Everything that one space replaces, other than a single space itself.
_UNEVEN_GAP = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space."""
    return F.regexp_replace(text, _UNEVEN_GAP, " ")


def exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose texts are equal after white-space normalisation.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id of the group),
    ``group_size``, ``kept`` and ``text_sha256``, a fingerprint of the normalised text that
    plays no part in the grouping.  A NULL text counts as empty, and all empty texts are
    copies of each other.  Ids are expected to be unique; rows that repeat an id and its
    text count as copies and share one decision.  Other columns are ignored.
    """
    text = normalised(text_of(text_column))
    unsettled = documents.select(
        F.col(id_column).alias("doc_id"), F.sha2(text, 256).alias("text_sha256"),
        F.lit(None).cast(documents.schema[id_column].dataType).alias("bucket"),
        text.cast("binary").alias("rest"))
    settled = []
    width = FIRST_DIGIT_BYTES
    while True:
        level = stored(_split(unsettled, width), "radix-level")
        settled.append(level.where("rest IS NULL").select("doc_id", "bucket", "group_size", "text_sha256"))
        unsettled = level.where("rest IS NOT NULL").select("doc_id", "text_sha256", "bucket", "rest")
        if unsettled.isEmpty():
            break
        width = min(width * DIGIT_GROWTH, LONGEST_DIGIT_BYTES)
    return reduce(DataFrame.union, settled).select(
        "doc_id", F.col("bucket").alias("keep_id"), "group_size",
        (F.col("doc_id") == F.col("bucket")).alias("kept"), "text_sha256")


def _split(documents: DataFrame, width: int) -> DataFrame:
    """One radix level: the new bucket of each document, named by its smallest id, and the bytes
    still to compare, NULL once the document is settled."""
    digits = documents.select(
        "doc_id", "text_sha256", "bucket", F.substring("rest", 1, width).alias("digit"),
        F.expr(f"substring(rest, {width + 1})").alias("rest"))
    shared = (
        digits.groupBy(F.col("bucket").alias("_bucket"), F.col("digit").alias("_digit"))
        .agg(F.min("doc_id").alias("_first"), F.count(F.lit(1)).alias("_size"))
        .where("_size > 1")
    )
    same = F.col("bucket").eqNullSafe(F.col("_bucket")) & (F.col("digit") == F.col("_digit"))
    goes_on = F.col("_size").isNotNull() & (F.octet_length("digit") == width)
    return digits.join(shared, same, "left").select(
        "doc_id", "text_sha256", F.coalesce("_first", "doc_id").alias("bucket"),
        F.coalesce("_size", F.lit(1)).alias("group_size"), F.when(goes_on, F.col("rest")).alias("rest"))
