"""Phase of pairs, wide numbers, long sample names, file paths and exports, on hand-made rows."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kinvar.functions.convert import to_long
from kinvar.plans.analyses import comphet_phase_check
from kinvar.sources.headers import scan_headers
from kinvar.sources.store import write_tsv
from kinvar.sources.tsv import local_path

# Genotypes of child, father and mother at the first and the second site.
PHASES = {
    "trans": ((1, 1), (1, 0), (0, 1), True),
    "cis": ((1, 1), (1, 1), (0, 0), False),
    "no_call": ((1, 1), (-1, 0), (0, 1), None),
    "missing_parent": ((1, 1), (None, 0), (1, 1), None),
    "child_without": ((0, 0), (1, 0), (0, 1), False),
}


def test_phase_of_pairs(spark):
    genotypes, pairs, samples = [], [], []
    for pid, (*people, _) in PHASES.items():
        pairs.append((f"{pid}_ch", pid, "G", f"{pid}_1", f"{pid}_2"))
        samples.append((pid, "child", "father", "mother", 2))
        genotypes += [(f"{pid}_{i}", who, gt) for who, gts in zip(("child", "father", "mother"), people, strict=True)
                      for i, gt in enumerate(gts, 1) if gt is not None]
    found = comphet_phase_check(
        spark.createDataFrame(pairs, "var_dbID string, pid string, gene string, v1 string, v2 string"),
        spark.createDataFrame(samples, "pid string, sample_id string, father_id string, mother_id string, affected int"),
        spark.createDataFrame(genotypes, "var_dbID string, sampleID string, GT int"))
    assert {r["pid"]: r["in_trans"] for r in found.collect()} == {pid: case[-1] for pid, case in PHASES.items()}


def test_whole_decimals_up_to_the_largest_long(spark):
    rows = spark.createDataFrame([("9223372036854775807.0", ), ("9.21E18", ), ("9.3E18", ), ("1.5", )], "n string")
    expected = [9223372036854775807, 9210000000000000000, None, None]
    assert [r[0] for r in rows.select(to_long("n")).collect()] == expected
    assert [r[0] for r in rows.select(to_long(F.col("n"))).collect()] == expected


def test_long_sample_names_are_kept(spark):
    name = "s" * (1 << 20) + "end"
    headers = spark.createDataFrame([("f", [f"GT_{name}", f"GQ_{name}"])], "source_file string, genotype_columns array<string>")
    assert scan_headers(headers).first()["sample"] == name


def test_paths_are_decoded_and_lose_their_host(spark):
    uris = spark.createDataFrame([("file:/a%20b/c+d", ), ("hdfs://host:1/x%2525", ), ("file:///p", )], "u string")
    assert [r[0] for r in uris.select(local_path(F.col("u"))).collect()] == ["/a b/c+d", "/x%25", "/p"]


def test_exports_keep_field_text(spark, tmp_dir):
    fields = ["  outer spaces ", 'a "quoted" word', "back\\slash"]
    path = write_tsv(spark.createDataFrame([tuple(fields)], "a string, b string, c string"), f"{tmp_dir}/out")
    text = Path(path).read_text()
    assert text.splitlines()[1].split("\t") == fields
    write_tsv(spark.createDataFrame([("again", )], "a string"), path)
    assert Path(path).read_text() == "a\nagain\n"


def test_exports_refuse_tabs(spark, tmp_dir):
    with pytest.raises(Exception, match="tab or line break"):
        write_tsv(spark.createDataFrame([("a\tb", )], "a string"), f"{tmp_dir}/out")
