"""TSV sources: writing a cohort's line tables out as files and reading them back is exact."""

from __future__ import annotations

import gzip
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from kinvar import schema
from kinvar.sources.tsv import numbered_lines, read_cohort_files

from helpers import row_multiset

KINDS = {
    "ped": (schema.PED_TABLE, schema.PED_FIELDS, None),
    "gado": (schema.GADO_TABLE, schema.GADO_FIELDS, "probe_id\tgene\trank\tzscore"),
    "genes": (schema.GENE_TABLE, schema.GENE_FIELDS, "\t".join(schema.GENE_FIELDS)),
    "comphet": (schema.COMPHET_TABLE, schema.COMPHET_FIELDS, "\t".join(schema.COMPHET_FIELDS)),
}


def _text(fields) -> str:
    """A line from its fields; trailing missing fields are absent from the line."""
    present = list(fields)
    while present and present[-1] is None:
        present.pop()
    return "\t".join(present)


def _write(path: str, lines_by_no: dict[int, str], header: str | None) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    last = max(lines_by_no) if lines_by_no else 0
    out = []
    for no in range(1, last + 1):
        if no == 1 and header is not None:
            out.append(header)
        else:
            out.append(lines_by_no.get(no, ""))
    if header is not None and not lines_by_no:
        out = [header]
    data = ("\n".join(out) + "\n").encode()
    opener = gzip.open if path.endswith(".gz") else open
    with opener(path, "wb") as fh:
        fh.write(data)


def _write_cohort(src: str, root: str) -> None:
    # Files are rebuilt from the line tables: comment rows hold their text in the first field.
    for kind, (table, fields, header) in KINDS.items():
        rows = pq.read_table(f"{src}/{table}.parquet").to_pylist()
        by_file = defaultdict(dict)
        for r in rows:
            by_file[r["source_file"]][r["line_no"]] = _text(r[f] for f in fields)
        for path, lines in by_file.items():
            _write(root + path, lines, header)
    headers = {r["source_file"]: r["genotype_columns"]
               for r in pq.read_table(f"{src}/{schema.HEADER_TABLE}.parquet").to_pylist()}
    by_file = defaultdict(dict)
    for r in pq.read_table(f"{src}/{schema.VARIANT_TABLE}.parquet").to_pylist():
        fields = [r[f] for f in schema.VARIANT_FIELD_NAMES]
        if r["genotypes"] is not None:
            fields += list(r["genotypes"])
        by_file[r["source_file"]][r["line_no"]] = _text(fields)
    for path, lines in by_file.items():
        header = "\t".join(list(schema.VARIANT_FIELD_NAMES) + list(headers.get(path, [])))
        _write(root + path, lines, header)
    manifest = pq.read_table(f"{src}/{schema.MANIFEST_TABLE}.parquet").to_pylist()
    columns = ["received_at", "pedigree", "n_all_samples", "n_affected_samples", *schema.MANIFEST_FILE_COLUMNS]
    text = ["\t".join(columns)]
    for r in sorted(manifest, key=lambda r: r["manifest_line"]):
        values = [r["received_at"].strftime("%Y-%m-%d %H:%M:%S.%f")] + [r[c] for c in columns[1:]]
        text.append(_text(values))
    with open(os.path.join(root, "manifest.tsv"), "w") as fh:
        fh.write("\n".join(text) + "\n")


@pytest.fixture(scope="module")
def round_trip(spark, data_root, tmp_path_factory):
    src = str(data_root / "sf0.001")
    root = str(tmp_path_factory.mktemp("cohort-files"))
    _write_cohort(src, root)
    cohort = f"{root}/lake/cohort/*/*"
    globs = {"ped": f"{cohort}/*.ped.tsv*", "gado": f"{cohort}/*.gado.tsv*",
             "genes": f"{cohort}/*.genes.tsv*", "vars": f"{cohort}/*.vars.tsv*",
             "comphet": f"{cohort}/*.comphet.tsv*"}
    return src, root, read_cohort_files(spark, os.path.join(root, "manifest.tsv"), globs)


def _strip_root(rows, root):
    return [tuple(v[len(root):] if isinstance(v, str) and v.startswith(root) else v for v in r) for r in rows]


@pytest.mark.parametrize("kind, table", [
    ("ped", schema.PED_TABLE), ("gado", schema.GADO_TABLE), ("genes", schema.GENE_TABLE),
    ("comphet", schema.COMPHET_TABLE), ("vars", schema.VARIANT_TABLE), ("headers", schema.HEADER_TABLE),
])
def test_line_tables_round_trip(spark, round_trip, kind, table):
    src, root, lines = round_trip
    expected = spark.read.parquet(f"{src}/{table}.parquet")
    got = lines.of_kind(kind)
    assert got.columns == expected.columns
    if kind == "headers":
        got = got.where("size(genotype_columns) > 0")
        expected = expected.where("size(genotype_columns) > 0")
    assert row_multiset(_strip_root(got.collect(), root)) == row_multiset(expected.collect())


def test_manifest_round_trip(spark, round_trip):
    src, root, lines = round_trip
    expected = spark.read.parquet(f"{src}/{schema.MANIFEST_TABLE}.parquet")
    assert row_multiset(_strip_root(lines.manifest.collect(), root)) == row_multiset(expected.collect())


def test_line_numbers_survive_file_splits(spark, tmp_path):
    path = str(tmp_path / "big.tsv")
    with open(path, "w") as fh:
        for i in range(1, 20001):
            fh.write(f"line{i}\t{'x' * 40}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        lines = numbered_lines(spark, path)
        assert lines.rdd.getNumPartitions() > 1
        bad = lines.where("value NOT LIKE concat('line', CAST(line_no AS STRING), '\t%')").count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert bad == 0 and lines.count() == 20000
