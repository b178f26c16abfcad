"""Lenient text-to-number parsing.

Spark's own ``try_cast`` accepts forms such as ``4d``, ``0x1p3`` and ``NaN`` that must count
as junk here, so the text is first checked against a strict decimal pattern and only then
cast.  Junk becomes NULL, never 0 and never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal with an optional exponent, surrounded by ASCII white space.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
_ASCII_EDGE_SPACE = r"^\s+|\s+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_number(c: Column | str) -> Column:
    """The decimal value of ``c`` as a double when the whole text is a number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), F.regexp_replace(c, _ASCII_EDGE_SPACE, "").try_cast("double"))


def parse_count(c: Column | str) -> Column:
    """A count written with thousands separators (``1,23,456``); junk such as ``GET`` is NULL."""
    return lenient_number(F.replace(_col(c), F.lit(","), F.lit("")))


def coerce_year(c: Column | str) -> Column:
    """A year read as a lenient number and kept as a bigint only when it is whole."""
    x = lenient_number(c)
    return F.when(x == F.floor(x), x.try_cast("long"))
