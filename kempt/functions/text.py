"""Text clean-up expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field tokens that CSV exports use for a missing value.  Case matters.
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# One trailing number (a rating such as 4.1, or any digits), optionally before one final
# line break.  (?d) makes $ see only \n; (?U) makes \s and \d Unicode-aware.
TRAILING_NUMBER = r"(?Ud)\s*\d+(\.\d+)?$"
_UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(_col(c), _UNICODE_EDGE_SPACE, "")


def clean_company(c: Column | str) -> Column:
    """Drop one trailing rating or number from a scraped employer name, then strip it."""
    return strip_unicode(F.regexp_replace(_col(c), TRAILING_NUMBER, ""))


def blank_to_null(c: Column | str) -> Column:
    """Exactly the empty string becomes NULL; anything else, blanks included, is kept."""
    return F.nullif(_col(c), F.lit(""))


def null_tokens_to_null(c: Column | str, tokens: Iterable[str] = NA_TOKENS) -> Column:
    """NULL when the whole field is one of ``tokens``."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)
