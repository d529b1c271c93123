"""From raw documents to packed training windows, stage by stage.

Each stage reads what the one before it wrote and its decisions take effect: documents that
fail the quality rules go, then exact copies, then all but one document of each group of
near copies; the rest is mixed to the target weights of its sources, where a document
taken several times becomes several rows, and packed.  An empty table gives no rows at any
stage, and columns beyond those the stages read are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinvar.llm import exact_copies, mixing, near_copies, packing, quality_rules
from kinvar.llm.common import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules; a NULL or empty text does not."""
    return quality_rules.judged(docs).where("kept").select("document.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, and one row of each document.

    Rows that repeat an id are one document, of which the row with the first text stays.
    """
    dropped = stored(exact_copies.exact_copies(docs).where("NOT kept").select("doc_id"), "dropped-copies")
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    place = F.row_number().over(Window.partitionBy("document.doc_id").orderBy("document.text"))
    first = kept.join(repeated, "doc_id", "left_semi").select(F.struct(*docs.columns).alias("document")).select(
        "document", place.alias("place")).where("place = 1")
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(first.select("document.*"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    dropped = stored(near_copies.near_copies(docs).where("doc_id <> class_id").select("doc_id"), "dropped-similar")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the weighted mix takes, repeated as often as it takes them."""
    times = F.sequence(F.lit(1), F.col("copies").cast("int")).alias("times")
    taken = stored(mixing.mix_sources(docs).where("copies > 0").select(F.col("doc_id").alias("taken_id"), times), "taken")
    rows = docs.select(F.struct(*docs.columns).alias("document")).join(taken, F.col("document.doc_id") == F.col("taken_id"))
    return rows.select("document", F.explode("times")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the packed windows, with their token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact copies", keep_first_copies),
    ("near copies", keep_one_of_similar),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
