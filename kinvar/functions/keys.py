"""Key builders.

Keys are built from the raw text, before any conversion, so that an ``NA`` key
part stays ``NA`` and two different spellings of a number stay different.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def site_key(chr_="chr", start="start", ref="ref", alt="alt") -> Column:
    """``chr_start_ref_alt``: identifies a site across pedigrees.  ``end`` is not part of it."""
    return F.concat_ws("_", _col(chr_), _col(start), _col(ref), _col(alt))


def record_key(pid="pid", rec_id="rec_id") -> Column:
    """``pid_recid``: identifies a record (or pair) within the cohort."""
    return F.concat_ws("_", _col(pid), _col(rec_id))


def pair_key(gene="gene", site1="site1", site2="site2") -> Column:
    """``gene_site1_site2``: the normalized layout's pair id; member order is kept."""
    return F.concat_ws("_", _col(gene), _col(site1), _col(site2))
