"""Prices and salary texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kempt.functions.numbers import lenient_number
from kempt.functions.text import strip_unicode

# A price starts with a non-digit prefix (the currency) followed by digits, dots and commas.
CURRENCY_PATTERN = r"(?U)^(\D+)([\d.,]+)"
# The first maximal run of digits, commas and dots in a salary text.
SALARY_AMOUNT_PATTERN = r"(?U)([\d,.]+)"
# An amount of advertised pay, with the K for thousands that may follow it directly.
PAY_AMOUNT_PATTERN = r"[0-9]+(?:[.,][0-9]+)*[Kk]?"
# What only groups the digits of such an amount: commas, and dots before exactly three digits.
GROUPING_PATTERN = r"[,Kk]|\.(?=[0-9]{3}(?![0-9]))"
# Words for a pay period, and how many of these periods a year of work has.
PAY_PERIODS = [(("yr", "year"), 1), (("mo", "month"), 12), (("hr", "hour"), 2080)]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _amount(digits: Column) -> Column:
    return lenient_number(F.replace(digits, F.lit(","), F.lit("")))


def split_currency(c: Column | str) -> Column:
    """``struct(currency, amount)`` of a price such as ``₹1,049`` or ``Rs. 1,049``.

    The prefix is mandatory: a bare ``499`` gives two NULLs.  A malformed amount such as
    ``₹1.2.3`` keeps its currency and gets a NULL amount.
    """
    c = _col(c)
    matched = c.rlike(CURRENCY_PATTERN)
    currency = F.when(matched, strip_unicode(F.regexp_extract(c, CURRENCY_PATTERN, 1)))
    amount = F.when(matched, _amount(F.regexp_extract(c, CURRENCY_PATTERN, 2)))
    return F.struct(currency.alias("currency"), amount.alias("amount"))


def salary_amount(c: Column | str) -> Column:
    """First number of a salary text; ranges and ``K`` are not interpreted (``$80K`` is 80)."""
    return _amount(F.regexp_extract(_col(c), SALARY_AMOUNT_PATTERN, 1))


def salary_unit(c: Column | str) -> Column:
    """``per year`` when the text contains ``yr``, else ``per hour`` when it contains ``hr``."""
    c = _col(c)
    return F.when(c.contains("yr"), F.lit("per year")).when(c.contains("hr"), F.lit("per hour"))


def salary_currency(c: Column | str) -> Column:
    """``$`` when the text contains a dollar sign, else NULL."""
    c = _col(c)
    return F.when(c.contains("$"), F.lit("$"))


def yearly_pay(c: Column | str) -> Column:
    """``struct(low, high, currency)``: the yearly range that a pay text such as ``$80K - $100K`` states.

    One amount gives an equal low and high.  A K after the second of two amounts holds for both, and
    without a period word any K means yearly pay.  low and high are NULL when the text has no or more than two
    amounts, a zero or unreadable one (``1.2.3``), or no single known period.  currency is
    the first currency symbol; amounts aren't exchanged.
    """
    c = _col(c)
    found = F.regexp_extract_all(c, F.lit(PAY_AMOUNT_PATTERN), F.lit(0))
    has_k = lambda x: F.lower(F.right(x, F.lit(1))) == "k"
    last_k = has_k(F.element_at(found, -1))
    number = lambda x: F.regexp_replace(x, GROUPING_PATTERN, "").try_cast("double") * F.when(has_k(x) | last_k, 1000.0).otherwise(1.0)
    amounts = F.when(F.size(found).between(1, 2), F.transform(found, number))
    said = [(c.rlike(rf"(?i)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"), times) for words, times in PAY_PERIODS]
    stated = F.array_compact(F.array(*[F.when(named, F.lit(times)) for named, times in said]))
    times = F.when(F.size(stated) == 1, F.get(stated, F.lit(0))).when((F.size(stated) == 0) & F.exists(found, has_k), F.lit(1))
    yearly = F.when(F.forall(amounts, lambda x: F.coalesce(x > 0, F.lit(False))), F.transform(amounts, lambda x: x * times))
    symbol = F.nullif(F.regexp_extract(c, r"\p{Sc}", 0), F.lit(""))
    return F.struct(F.array_min(yearly).alias("low"), F.array_max(yearly).alias("high"), symbol.alias("currency"))
