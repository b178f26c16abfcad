"""A dict of report sections as one long table, for callers that want a single DataFrame."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def long_report(sections: Mapping[str, DataFrame]) -> DataFrame:
    """(section, row, field, value): every cell of every section as text.

    Rows are numbered within a section in the order of all their values, so the numbering is
    deterministic.  Sections are small report tables, so each is numbered in one task.
    """
    parts = []
    for name, df in sections.items():
        cols = df.columns
        as_text = [F.col(f"`{c}`").cast("string") for c in cols]
        numbered = df.select(*[F.col(f"`{c}`") for c in cols], F.row_number().over(Window.orderBy(*as_text)).alias("_row"))
        cells = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"`{c}`").cast("string").alias("value")) for c in cols])
        parts.append(numbered.select(F.lit(name).alias("section"), F.col("_row").cast("bigint").alias("row"), F.inline(cells)))
    return reduce(DataFrame.unionByName, parts)
