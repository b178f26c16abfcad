"""Column-level expressions.  Every function takes and returns a ``Column``."""
from kempt.functions.money import (
    salary_amount,
    salary_currency,
    salary_unit,
    split_currency,
)
from kempt.functions.numbers import coerce_year, lenient_number, parse_count
from kempt.functions.tagging import first_match, tag_all
from kempt.functions.text import blank_to_null, clean_company, null_tokens_to_null, strip_unicode

__all__ = [
    "blank_to_null",
    "clean_company",
    "coerce_year",
    "first_match",
    "lenient_number",
    "null_tokens_to_null",
    "parse_count",
    "salary_amount",
    "salary_currency",
    "salary_unit",
    "split_currency",
    "strip_unicode",
    "tag_all",
]
