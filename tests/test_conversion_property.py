"""Property: text conversion agrees with a plain-Python reading of the decimal grammar."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from kinvar.functions.convert import DECIMAL_PATTERN, to_double, to_long

# Alphabet of number characters plus letters and blanks that must never parse.
TEXTS = st.lists(st.text(alphabet="0123456789+-.eE Nna", min_size=0, max_size=8), min_size=50, max_size=50)


def _expected_double(text):
    return float(text) if re.fullmatch(DECIMAL_PATTERN.strip("^$"), text) else None


def _expected_long(text):
    value = _expected_double(text)
    if value is None or not -2**63 <= value < 2**63 or value != int(value):
        return None
    if re.fullmatch(r"[+-]?[0-9]+(\.0*)?", text):
        return int(text.split(".")[0])
    return int(value)


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_conversions_follow_the_decimal_grammar(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], T.StructType([T.StructField("x", T.StringType())]))
    rows = df.select("x", to_double("x").alias("d"), to_long("x").alias("n")).collect()
    for r in rows:
        assert r["d"] == _expected_double(r["x"]), r["x"]
        assert r["n"] == _expected_long(r["x"]), r["x"]
