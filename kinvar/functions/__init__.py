"""Column expressions: text conversion, keys and predicates."""

from kinvar.functions.convert import (
    ascii_lower, blank_to_null, convert, na_to_null, printf_3f, to_double, to_long,
)
from kinvar.functions.keys import pair_key, record_key, site_key

__all__ = [
    "ascii_lower", "blank_to_null", "convert", "na_to_null", "printf_3f", "to_double",
    "to_long", "pair_key", "record_key", "site_key",
]
