"""Every query with a reference statement returns the same rows and columns as DuckDB.

The statements are written independently of the Spark plans (window ranks, IN
subqueries, OR joins), over the dirty test tables and a small clean scale.
"""

from __future__ import annotations

import duckdb
import pytest

from kinvar import jobs, schema
from kinvar.plans.reference_sql import reference_queries, reference_sql

from helpers import row_multiset, rows_of

TABLES = (schema.MANIFEST_TABLE, schema.PED_TABLE, schema.GADO_TABLE, schema.GENE_TABLE,
          schema.VARIANT_TABLE, schema.HEADER_TABLE, schema.COMPHET_TABLE)
SCALES = ("odd", "sf0.001")


def _duckdb(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=SCALES)
def scale(request, data_root):
    folder = str(data_root / request.param)
    return folder, _duckdb(folder)


@pytest.mark.parametrize("name", reference_queries())
def test_matches_reference(spark, scale, name):
    folder, con = scale
    expected = con.execute(reference_sql(name))
    columns = [d[0] for d in expected.description]
    want = row_multiset(expected.fetchall())
    got_df = getattr(jobs, name)(spark, folder)
    assert got_df.columns == columns
    assert rows_of(got_df) == want
