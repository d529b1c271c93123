"""Helpers the corpus operators share: word splitting and stored intermediates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinvar.session import scratch_path

# A word is a run of characters other than space and the ASCII controls tab to carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def text_of(column: str) -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, WORD_GAP), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps neither recompute it
    nor lose it with an executor."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
