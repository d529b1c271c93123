"""The corpus operators applied to the tables of a folder, one function per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinvar.llm import exact_copies as copies
from kinvar.llm import (
    lattice, lexical_search, main_text, mixing, near_copies, neighbours, packing, passages, quality_rules, secret_scan,
    spelling, warc,
)
from kinvar.session import scratch_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.judged(_table(spark, source_dir, "documents"), carry=["doc_id"]).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def find_exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to."""
    return copies.exact_copies(_table(spark, source_dir, "documents"))


def mix_to_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    return mixing.mix_sources(_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def pack_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every piece of every document in the packed training windows."""
    return packing.pack_documents(_table(spark, source_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return main_text.extract_main_text(_table(spark, source_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives in a new folder and list the records read back from them."""
    path = scratch_path(spark, "warc")
    warc.write_archives(_table(spark, source_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def scan_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The credentials found in every document, counted and listed by kind and place."""
    found = secret_scan.find_secrets(_table(spark, source_dir, "documents"))

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda e: F.concat_ws(":", e["kind"], e["start"], e["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("findings", lambda e: e["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_rule = F.filter("findings", lambda e: e["kind"] != secret_scan.LEARNT)
    return found.select("doc_id", *map(number, secret_scan.RULES), F.sha2(listed(by_rule), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))


def score_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under models of six sevenths of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    return lattice.score_documents(_table(spark, source_dir, "documents"), held_out)


def find_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of similar texts that each document belongs to, and its number of links."""
    return near_copies.near_copies(_table(spark, source_dir, "documents"))


def cut_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a fingerprint of the rest."""
    return passages.remove_repeats(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def group_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every frequent word of the documents with its near words and the form it likely stands for."""
    return spelling.spelling_variants(spelling.vocabulary(_table(spark, source_dir, "documents")))


def search_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that best match the words of each benchmark item."""
    return lexical_search.search(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest neighbours of every fiftieth embedding among all embeddings."""
    return neighbours.nearest_neighbours(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
