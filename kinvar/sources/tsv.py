"""Reading the cohort's tab-separated files into line tables.

Each file kind is one multi-file text scan (plain or gzip), so the plan does not
grow with the number of pedigrees.  Every line keeps its 1-based number in its
file: a text split's rows arrive in file order, so a line's number is its
position within its split plus the number of lines in the file's earlier
splits.  Those per-split counts form a table of one row per split, far smaller
than the lines, which adaptive execution broadcasts back to them.

Blank lines are skipped.  Lines starting with ``#`` are comments: their text is
kept in the first field and the other fields are NULL.  Every kind but PED has
a header: its file's first non-comment line.  A line with fewer fields than its
file needs keeps NULL in the missing ones (a short line).  Fields are taken by
position; the genotype block of a variant file (``GT_``/``GQ_`` columns, in header
order) may stand anywhere, is taken out first and becomes an array.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from kinvar import schema
from kinvar.operators.ordinal import dense_ordinal
from kinvar.sources.lines import LineTables
from kinvar.sources.manifest import all_manifest_files, valid_manifest

# Positional field names of the kinds read by position.
POSITIONAL_FIELDS = {
    "ped": schema.PED_FIELDS,
    "gado": schema.GADO_FIELDS,
    "genes": schema.GENE_FIELDS,
    "comphet": schema.COMPHET_FIELDS,
}
MANIFEST_COLUMNS = ("pedigree", "n_all_samples", "n_affected_samples") + schema.MANIFEST_FILE_COLUMNS


def local_path(uri: Column) -> Column:
    """A scan's file URI as the plain path a manifest lists.

    Scheme and host are dropped and percent codes decoded: ``hdfs://host:1/a%20b`` is ``/a b``.
    """
    return F.url_decode(F.replace(without_host(uri), F.lit("+"), F.lit("%2B")))


def without_host(path: Column) -> Column:
    """A path without its scheme and host."""
    return F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


@dataclass(frozen=True)
class Under:
    """The files anywhere under ``folder`` whose names match ``pattern``, called by their path below it."""

    folder: str
    pattern: str

    def read(self, reader: DataFrameReader) -> DataFrameReader:
        return reader.option("recursiveFileLookup", True).option("pathGlobFilter", self.pattern)

    def name(self, path: Column) -> Column:
        folder = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", self.folder).rstrip("/")
        return F.substr(path, F.lit(len(folder) + 2))


def numbered_lines(spark: SparkSession, paths: str | Sequence[str] | Under) -> DataFrame:
    """``source_file, line_no, value`` for every line of the given files (globs allowed)."""
    source_file = local_path(F.col("_metadata.file_path"))
    if isinstance(paths, Under):
        texts, source_file = paths.read(spark.read).text(paths.folder), paths.name(source_file)
    else:
        texts = spark.read.text(paths if isinstance(paths, str) else list(paths))
    raw = texts.select(
        source_file.alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )
    splits = raw.groupBy("source_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row"),
    )
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "source_file", "_block", "_first_row",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    return raw.join(offsets, ["source_file", "_block"]).select(
        "source_file",
        (F.col("_offset") + F.col("_row") - F.col("_first_row") + 1).alias("line_no"),
        "value",
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: the line number and tokens of its first non-blank, non-comment line."""
    data = lines.where((F.col("value") != "") & ~F.col("value").startswith("#"))
    first = data.groupBy("source_file").agg(F.min_by(F.struct("line_no", "value"), F.col("line_no")).alias("_h"))
    return first.select("source_file", F.col("_h.line_no").alias("_header_line"),
                        F.split(F.col("_h.value"), "\t", -1).alias("_header"))


def _classified(lines: DataFrame, headers: DataFrame | None) -> DataFrame:
    """Drop blank lines and header lines; flag comments; attach each file's header tokens."""
    lines = lines.where(F.col("value") != "").withColumn("_comment", F.col("value").startswith("#"))
    if headers is None:
        return lines
    return lines.join(headers, "source_file").where(F.col("line_no") != F.col("_header_line"))


def _fields_by_position(names: Sequence[str]) -> list[Column]:
    tokens = F.split(F.col("value"), "\t", -1)
    first = F.when(F.col("_comment"), F.col("value")).otherwise(F.get(tokens, 0)).alias(names[0])
    rest = [F.when(~F.col("_comment"), F.get(tokens, i)).alias(n) for i, n in enumerate(names) if i > 0]
    return [first, *rest]


def read_positional(spark: SparkSession, paths, kind: str) -> DataFrame:
    """A PED, GADO, gene or comphet line table from files of that kind."""
    names = POSITIONAL_FIELDS[kind]
    numbered = numbered_lines(spark, paths)
    lines = _classified(numbered, None if kind == "ped" else file_headers(numbered))
    return lines.select("source_file", "line_no", *_fields_by_position(names))


def _positions(genotypes: bool) -> Column:
    """Where the header has the genotype block, or all other fields."""
    indexed = F.transform(F.col("_header"), lambda name, i: F.struct(name.alias("name"), i.alias("pos")))
    found = F.filter(indexed, lambda s: (s["name"].startswith("GT_") | s["name"].startswith("GQ_")) == F.lit(genotypes))
    return F.transform(found, lambda s: s["pos"])


def read_variants(spark: SparkSession, paths) -> tuple[DataFrame, DataFrame]:
    """The variant line table and the per-file genotype headers, from variant files."""
    numbered = numbered_lines(spark, paths)
    heads = file_headers(numbered)
    lines = _classified(numbered, heads)
    tokens = F.split(F.col("value"), "\t", -1)
    with_tokens = lines.select("source_file", "line_no", "value", "_comment", "_header",
                               tokens.alias("_tokens"), _positions(True).alias("_gpos"),
                               _positions(False).alias("_fpos"))

    def field(name: str, i: int) -> Column:
        value = F.get(F.col("_tokens"), F.get(F.col("_fpos"), F.lit(i)))
        if i == 0:
            return F.when(F.col("_comment"), F.col("value")).otherwise(value).alias(name)
        return F.when(~F.col("_comment"), value).alias(name)

    complete_block = ~F.col("_comment") & (F.size("_tokens") >= F.size("_header"))
    genotypes = F.when(complete_block, F.transform(F.col("_gpos"), lambda p: F.get(F.col("_tokens"), p)))
    variants = with_tokens.select(
        "source_file", "line_no",
        *[field(n, i) for i, n in enumerate(schema.VARIANT_FIELD_NAMES)],
        genotypes.alias("genotypes"),
    )
    headers = heads.select(
        "source_file",
        F.filter(F.col("_header"), lambda n: n.startswith("GT_") | n.startswith("GQ_")).alias("genotype_columns"),
    )
    return variants, headers


def read_manifest(spark: SparkSession, path: str | Under) -> DataFrame:
    """Manifest TSVs read by column name: one row per data line, numbered in file order.

    Several manifests count as one, in the order of their paths.
    ``received_at`` is parsed when the manifest has such a column, else NULL.
    """
    numbered = numbered_lines(spark, path)
    lines = _classified(numbered, file_headers(numbered)).where(~F.col("_comment"))
    tokens = F.split(F.col("value"), "\t", -1)

    def by_name(name: str) -> Column:
        pos = F.array_position(F.col("_header"), F.lit(name)).cast("int") - 1
        return F.when(pos >= 0, F.get(tokens, pos))

    sizes = numbered.groupBy("source_file").agg(F.max("line_no").alias("_size"))
    earlier = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("source_file", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    typed = lines.join(offsets, "source_file").select(
        (F.col("_before") + F.col("line_no")).alias("line_no"),
        *[(without_host(by_name(c)) if c in schema.MANIFEST_FILE_COLUMNS else by_name(c)).alias(c)
          for c in MANIFEST_COLUMNS],
        F.to_timestamp(by_name("received_at")).alias("received_at"),
    )
    return dense_ordinal(typed, "line_no", "manifest_line").select(
        "manifest_line", *MANIFEST_COLUMNS, "received_at",
    )


def read_cohort_files(spark: SparkSession, manifest_path: str | Under,
                      file_globs: dict[str, str] | dict[str, Under]) -> LineTables:
    """Line tables of a cohort kept as TSV files.

    ``file_globs`` maps each file kind (``ped``, ``gado``, ``genes``, ``vars``,
    ``comphet``) to the paths or glob holding all its files; rows are matched to
    manifest lines later by ``source_file``, so files the manifest does not name
    are read but never used.
    """
    variants, headers = read_variants(spark, file_globs["vars"])
    return LineTables(
        manifest=read_manifest(spark, manifest_path),
        ped=read_positional(spark, file_globs["ped"], "ped"),
        gado=read_positional(spark, file_globs["gado"], "gado"),
        genes=read_positional(spark, file_globs["genes"], "genes"),
        vars=variants,
        headers=headers,
        comphet=read_positional(spark, file_globs["comphet"], "comphet"),
    )


def read_intake(spark: SparkSession, folder: str) -> LineTables:
    """Line tables of a folder in which manifests and the files they name lie at any depth.

    Manifests are called ``manifest.tsv`` and name the other files by their path below the
    folder.  The end of a file's name tells its kind, as in ``F1.vars.tsv.gz``.
    """
    return read_cohort_files(spark, Under(folder, "manifest.tsv"),
                             {kind: Under(folder, f"*.{kind}.tsv*") for kind in schema.FILE_KINDS})


def missing_files(spark: SparkSession, folder: str, lines: LineTables) -> DataFrame:
    """The files that valid manifest lines name but that do not lie in the folder."""
    files = Under(folder, "*.tsv*")
    present = files.read(spark.read.format("binaryFile")).load(folder).select(
        files.name(local_path(F.col("_metadata.file_path"))).alias("source_file"))
    return all_manifest_files(valid_manifest(lines.manifest)).join(present, "source_file", "left_anti")
