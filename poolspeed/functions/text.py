"""Normalizers for codes delivered with inconsistent case and white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip leading and trailing white space of any kind (spaces, tabs)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def norm_code(c) -> Column:
    """Trim white space and upper-case, so ' i007' and 'I007\\t' agree."""
    return F.upper(trim_ws(c))


def squash_code(c) -> Column:
    """Remove all white space and upper-case (pool codes)."""
    return F.upper(F.regexp_replace(_col(c), r"\s+", ""))
