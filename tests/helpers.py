"""Helpers for building small line tables and comparing results."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kinvar import schema
from kinvar.sources.lines import LineTables

_TEXT = T.StringType()


def _text_schema(fields) -> T.StructType:
    return T.StructType(
        [T.StructField("source_file", _TEXT), T.StructField("line_no", T.LongType())]
        + [T.StructField(f, _TEXT) for f in fields]
    )


MANIFEST_SCHEMA = T.StructType(
    [T.StructField("manifest_line", T.LongType()), T.StructField("pedigree", _TEXT),
     T.StructField("n_all_samples", _TEXT), T.StructField("n_affected_samples", _TEXT)]
    + [T.StructField(c, _TEXT) for c in schema.MANIFEST_FILE_COLUMNS]
    + [T.StructField("received_at", T.TimestampType())]
)
VARIANT_SCHEMA = T.StructType(
    _text_schema(schema.VARIANT_FIELD_NAMES).fields
    + [T.StructField("genotypes", T.ArrayType(_TEXT))]
)
HEADER_SCHEMA = T.StructType([T.StructField("source_file", _TEXT),
                              T.StructField("genotype_columns", T.ArrayType(_TEXT))])


def ts(day: int) -> datetime:
    return datetime(2025, 1, day, tzinfo=timezone.utc)


def manifest_row(line: int, pid: str, n_all="3", n_aff="1", day: int = 1, files: dict | None = None):
    files = files or {}
    paths = {c: files.get(c, f"/cohort/{pid}/{pid}.{c.split('_')[0]}.tsv") for c in schema.MANIFEST_FILE_COLUMNS}
    return (line, pid, n_all, n_aff, *[paths[c] for c in schema.MANIFEST_FILE_COLUMNS], ts(day))


def variant_row(source_file: str, line_no: int, genotypes=None, **fields):
    """A made-up variant line for tests, with defaults for every field; ``fields`` override by name."""
    defaults = {name: "0" for name in schema.VARIANT_FIELD_NAMES}
    defaults.update({
        "rec_id": f"rec{line_no}", "var_id": f"v{line_no}", "gene": "G1", "chr": "chr1",
        "start": str(1000 + line_no), "end": str(1000 + line_no), "ref": "A", "alt": "C",
        "var_type": "SNV", "aa_change": "NA", "known_ids": "NA", "max_pop_af": "0.001",
        "cohort_af": "0.01", "reg_id": "NA", "db_source": "NA", "reg_type": "NA",
        "consequence": "missense_variant", "sup_comphet_mum": "NA", "sup_comphet_dad": "NA",
    })
    defaults.update(fields)
    return (source_file, line_no, *[defaults[n] for n in schema.VARIANT_FIELD_NAMES],
            genotypes if genotypes is not None else [])


def line_tables(spark: SparkSession, manifest=(), ped=(), gado=(), genes=(), variants=(), headers=(),
                comphet=()) -> LineTables:
    def frame(rows, struct):
        return spark.createDataFrame(list(rows), struct)

    return LineTables(
        manifest=frame(manifest, MANIFEST_SCHEMA),
        ped=frame(ped, _text_schema(schema.PED_FIELDS)),
        gado=frame(gado, _text_schema(schema.GADO_FIELDS)),
        genes=frame(genes, _text_schema(schema.GENE_FIELDS)),
        vars=frame(variants, VARIANT_SCHEMA),
        headers=frame(headers, HEADER_SCHEMA),
        comphet=frame(comphet, _text_schema(schema.COMPHET_FIELDS)),
    )


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    return value


def row_multiset(rows) -> list:
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


def rows_of(df: DataFrame) -> list:
    return row_multiset(df.collect())
