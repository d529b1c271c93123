"""The command-line entry: load a store and run the reports over it."""

from __future__ import annotations

import os

from kinvar.__main__ import main
from kinvar.sources.store import read_table


def test_load_then_reports(spark, data_root, tmp_path):
    store = str(tmp_path / "store")
    assert main(["load", "--source", str(data_root / "sf0.001"), "--store", store, "--no-genos"]) == 0
    assert read_table(spark, store, "vars").count() > 0
    assert read_table(spark, store, "genos", required=False) is None
    assert main(["reports", "--store", store, "--reports", str(tmp_path / "r"),
                 "--exports", str(tmp_path / "e")]) == 0
    assert len([name for name in os.listdir(tmp_path / "e") if name.endswith(".tsv")]) == 11
    assert main(["sql", "SELECT count(*) AS n_families FROM family", "--store", store]) == 0


def test_query_runs_a_job(spark, data_root, capsys):
    assert main(["query", "table_family", "--source", str(data_root / "sf0.001"), "--show", "3"]) == 0
    assert "n_affected" in capsys.readouterr().out
