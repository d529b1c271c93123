"""Conversion of landed text fields to typed columns.

All conversions are built-in expressions, so they stay inside whole-stage code
generation.  A number is accepted only when its text is a plain decimal
(optional sign, digits, optional fraction and exponent); ``NA``, the empty
string, ``NaN``, ``Infinity`` and any other text become NULL.  Integer columns
also accept whole-number decimals such as ``3.0``.

Conversions of a named column are written as one SQL expression each: a
64-field projection is then one round trip to the JVM per field rather than one
per operator, which keeps plan construction fast for the wide tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: sign, digits with optional fraction (or a bare fraction), exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer, optionally written with a zero fraction ("3", "3.0", "3.").
INTEGER_PATTERN = r"^([+-]?[0-9]+)(\.0*)?$"

# Holds every long, with 18 digits after the point.
_WIDE_DECIMAL = "decimal(38, 18)"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_pattern(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\") + "'"


# Characters a plain decimal can contain; text with any other character is not a number.
_NUMBER_CHARS = r"^[-+.0-9eE]+$"
_DIGITS = r"^[-+]?[0-9]+$"


def double_sql(name: str) -> str:
    """SQL text converting column ``name`` to a double.

    Text made only of number characters is parsed; a malformed one (``1.2.3``,
    ``e5``) parses to NULL, and ``NaN``, ``Infinity`` and blanks never reach the
    parser.  This accepts exactly the texts :data:`DECIMAL_PATTERN` accepts.
    """
    q = _quoted(name)
    return f"CASE WHEN {q} RLIKE {_sql_pattern(_NUMBER_CHARS)} THEN TRY_CAST({q} AS DOUBLE) END"


def long_sql(name: str) -> str:
    """SQL text converting column ``name`` to a long: exact for digits, else whole decimals."""
    q = _quoted(name)
    value = f"TRY_CAST({q} AS DOUBLE)"
    return (
        f"CASE WHEN {q} RLIKE {_sql_pattern(_DIGITS)} THEN TRY_CAST({q} AS BIGINT) "
        f"WHEN {q} RLIKE {_sql_pattern(_NUMBER_CHARS)} AND {value} = floor({value}) "
        f"THEN IF({value} = 0, 0, TRY_CAST(TRY_CAST({q} AS {_WIDE_DECIMAL}) AS BIGINT)) END"
    )


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c) -> Column:
    """The number the text denotes as a double, else NULL."""
    if isinstance(c, str):
        return F.expr(double_sql(c))
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def to_long(c) -> Column:
    """The whole number the text denotes as a long, else NULL.

    Digits are cast exactly; other decimal forms are accepted when their value is
    whole (``3.0``, ``1e3``).
    """
    if isinstance(c, str):
        return F.expr(long_sql(c))
    exact = F.regexp_extract(c, INTEGER_PATTERN, 1).try_cast("long")
    value = c.try_cast("double")
    whole = F.when(value == 0, F.lit(0).cast("long")).when(
        value == F.floor(value), c.try_cast(_WIDE_DECIMAL).try_cast("long"))
    return F.when(c.rlike(INTEGER_PATTERN), exact).when(c.rlike(DECIMAL_PATTERN), whole)


def na_to_null(c) -> Column:
    """The text unless it is ``NA``."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN {_quoted(c)} != 'NA' THEN {_quoted(c)} END")
    return F.when(c != F.lit("NA"), c)


def blank_to_null(c) -> Column:
    """The text unless it is ``NA`` or empty."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN {_quoted(c)} NOT IN ('NA', '') THEN {_quoted(c)} END")
    return F.when(~c.isin("NA", ""), c)


def convert(c, kind: str) -> Column:
    """Apply a conversion kind (``text``, ``na``, ``blank``, ``long``, ``double``)."""
    if kind == "text":
        return _col(c)
    if kind == "na":
        return na_to_null(c)
    if kind == "blank":
        return blank_to_null(c)
    if kind == "long":
        return to_long(c)
    if kind == "double":
        return to_double(c)
    raise ValueError(f"unknown conversion kind: {kind}")


def all_present(names) -> Column:
    """True when none of the named columns is NULL."""
    return F.expr(" AND ".join(f"{_quoted(n)} IS NOT NULL" for n in names))


def ascii_lower(c) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(_col(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def printf_3f(x) -> Column:
    """Round a double to three decimals as C's ``%.3f`` does, as a double.

    ``format_number`` rounds half to even on the exact binary value, which is what
    ``printf`` does (rank 3 of 16 gives 0.812); ``round`` and ``bround`` do not.
    """
    return F.regexp_replace(F.format_number(_col(x), 3), ",", "").cast("double")
