"""The landed line tables: one row per line of one input file.

Each table is keyed by ``source_file`` (the path the manifest lists) and
``line_no`` (1-based line number in that file).  Fields are text exactly as
written; a NULL field means the line was too short to have it.  Lines that a load
has copied carry the number of fields they have in the column ``n_present``, and the fixed
variant fields of a complete line in one column, ``packed``.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinvar import schema
from kinvar.functions.convert import all_present

# First file field of each line table: a line whose first field starts with '#' is a comment.
FIRST_FIELD = {
    "ped": "pid",
    "gado": "probe_id",
    "genes": "gene_id",
    "vars": "rec_id",
    "comphet": "rec_id",
}

PRESENT = "n_present"
PACKED = "packed"
_KEY_COLUMNS = ("source_file", "line_no", PRESENT, PACKED)


def file_fields(df: DataFrame) -> list[str]:
    """The file fields of a line table: every column but its place, ``n_present`` and ``packed``."""
    return [c for c in df.columns if c not in _KEY_COLUMNS]


def is_comment(kind: str) -> Column:
    """The line is a comment: its first field starts with '#'."""
    return F.coalesce(F.col(FIRST_FIELD[kind]).startswith("#"), F.lit(False))


def fields_present(df: DataFrame) -> Column:
    """How many file fields are not NULL."""
    if PRESENT in df.columns:
        return F.col(PRESENT)
    return reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("long") for c in file_fields(df)])


def has_all_fields(df: DataFrame) -> Column:
    """No file field is NULL."""
    if PRESENT in df.columns:
        return F.col(PRESENT) == len(file_fields(df))
    return all_present(file_fields(df))


def _packed_text() -> str:
    return "concat(" + ", '\\t', ".join(f"`{name}`" for name in schema.VARIANT_FIELD_NAMES) + ")"


def present_or_counted(variants: DataFrame) -> Column:
    """:func:`fields_present` of variant lines that are also packed: only short ones are counted field by field."""
    fields = file_fields(variants)
    others = [F.col(c).isNotNull() for c in fields if c not in schema.VARIANT_FIELD_NAMES]
    complete = reduce(lambda a, b: a & b, others, F.expr(_packed_text()).isNotNull())
    return F.when(complete, F.lit(len(fields)).cast("long")).otherwise(fields_present(variants))


def packed_fields() -> Column:
    """The fixed variant fields as one text with tabs between them, as in the file; its text is NULL in a short line.

    One long value is written, moved and read in far less time than 64 short ones.  Should a field hold
    a tab itself, the fields are listed too.
    """
    text, names = _packed_text(), [f"`{name}`" for name in schema.VARIANT_FIELD_NAMES]
    return F.expr(f"named_struct('text', {text}, 'list', "
                  f"CASE WHEN substring_index({text}, '\\t', {len(names)}) != {text} THEN array({', '.join(names)}) END)")


def unpacked(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of ``df`` and those of the fixed variant fields that are not among them."""
    fields = F.expr(f"coalesce({PACKED}.list, split({PACKED}.text, '\\t'))").alias("_fields")
    return df.select(*keep, fields).select(*keep, *[
        F.expr(f"_fields[{i}]").alias(name) for i, name in enumerate(schema.VARIANT_FIELD_NAMES) if name not in keep])


def data_lines(df: DataFrame, kind: str) -> DataFrame:
    """Lines that are not comments, short lines included."""
    return df.where(~is_comment(kind))


def complete_lines(df: DataFrame, kind: str) -> DataFrame:
    """Data lines with every field present: the lines a load stores."""
    return df.where(~is_comment(kind) & has_all_fields(df)).drop(PRESENT)


def short_lines(df: DataFrame, kind: str) -> DataFrame:
    """Data lines missing at least one field: the lines a load quarantines."""
    return df.where(~is_comment(kind) & ~has_all_fields(df))


_TABLES = {
    "manifest": schema.MANIFEST_TABLE,
    "ped": schema.PED_TABLE,
    "gado": schema.GADO_TABLE,
    "genes": schema.GENE_TABLE,
    "vars": schema.VARIANT_TABLE,
    "headers": schema.HEADER_TABLE,
    "comphet": schema.COMPHET_TABLE,
}


class LineTables:
    """The manifest, the per-file line tables and the variant-file headers.

    Tables are given as DataFrames, or as a reader that opens each one the first
    time it is used, so a job that needs two tables does not open all seven.
    """

    def __init__(self, reader=None, **frames: DataFrame):
        unknown = set(frames) - set(_TABLES)
        if unknown:
            raise TypeError(f"unknown line tables: {sorted(unknown)}")
        if reader is None and set(frames) != set(_TABLES):
            raise TypeError(f"missing line tables: {sorted(set(_TABLES) - set(frames))}")
        self._reader = reader
        self._frames = dict(frames)

    @classmethod
    def read_parquet(cls, spark: SparkSession, folder: str) -> "LineTables":
        """Read the seven tables from ``<folder>/<table>.parquet`` as they are used."""
        root = folder.rstrip("/")
        return cls(reader=lambda kind: spark.read.parquet(f"{root}/{_TABLES[kind]}.parquet"))

    def of_kind(self, kind: str) -> DataFrame:
        if kind not in self._frames:
            self._frames[kind] = self._reader(kind)
        return self._frames[kind]

    manifest = property(lambda self: self.of_kind("manifest"))
    ped = property(lambda self: self.of_kind("ped"))
    gado = property(lambda self: self.of_kind("gado"))
    genes = property(lambda self: self.of_kind("genes"))
    vars = property(lambda self: self.of_kind("vars"))
    headers = property(lambda self: self.of_kind("headers"))
    comphet = property(lambda self: self.of_kind("comphet"))

    def with_manifest(self, manifest: DataFrame) -> "LineTables":
        """The same files under another manifest, e.g. the lines received after a cutoff."""
        return self._replaced("manifest", manifest)

    def with_variants(self, variants: DataFrame) -> "LineTables":
        """The same tables with other variant lines, e.g. a sorted copy of those a load needs."""
        return self._replaced("vars", variants)

    def _replaced(self, kind: str, table: DataFrame) -> "LineTables":
        return LineTables(reader=self._reader, **{**self._frames, kind: table})
