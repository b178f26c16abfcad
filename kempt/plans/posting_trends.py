"""Job postings compared with each other: dates out of line, spellings of one employer, demand for skills."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kempt.functions.dates import normalize_date, utc_date
from kempt.functions.tagging import with_tags
from kempt.functions.vocabulary import SKILL_RULES
from kempt.operators.reporting import exploded_counts
from kempt.plans.jobs import drop_blank_company
from kempt.session import spread_for_cpu
from kempt.stored import stored


def _with_neighbours(rows: DataFrame, order_by: str, reach: int) -> DataFrame:
    """``rows`` cut into ranges (column part) of ``order_by``, each with the ``reach`` rows before
    and after it as guests, so that every range can look around on its own.

    Guests come from the first and last rows of the ranges, whose number follows the number of
    ranges and not of rows; only those are ordered in one place.
    """
    ranged = stored(rows.repartitionByRange(order_by).withColumn("part", F.spark_partition_id()))
    inside = Window.partitionBy("part")
    from_start, from_end = (F.row_number().over(inside.orderBy(o)) for o in (F.asc(order_by), F.desc(order_by)))
    first = ranged.withColumn("at", from_start).where(F.col("at") <= reach).select(*rows.columns, "part", (F.col("at") == 1).alias("first"), F.lit(False).alias("last"))
    last = ranged.withColumn("at", from_end).where(F.col("at") <= reach).select(*rows.columns, "part", F.lit(False).alias("first"), (F.col("at") == 1).alias("last"))
    edges = first.union(last).groupBy(*rows.columns, "part").agg(F.max("first").alias("first"), F.max("last").alias("last"))
    along = Window.orderBy(order_by)
    row = F.struct(*rows.columns)
    before = F.when(F.col("first"), F.collect_list(row).over(along.rowsBetween(-reach, -1)))
    after = F.when(F.col("last"), F.collect_list(row).over(along.rowsBetween(1, reach)))
    sides = edges.select("part", before.alias("before"), after.alias("after"))
    none = F.array().cast(sides.schema["before"].dataType)
    guests = sides.select("part", F.explode(F.concat(F.coalesce("before", none), F.coalesce("after", none))).alias("row"))
    return ranged.withColumn("guest", F.lit(False)).unionByName(guests.select("row.*", "part", F.lit(True).alias("guest")))


def late_postings(df: DataFrame, order_by: str = "row_id", reach: int = 5, days: int = 30) -> DataFrame:
    """Postings dated at least ``days`` before their neighbours in file order.

    The neighbours are up to ``reach`` dated postings on each side.  A posting is late when its date
    lies that far before the middle dates of both sides (the earlier one of two); a side without
    postings is ignored.  Returns the order column, dates and days_late, the smaller distance.
    """
    dated = df.select(order_by, utc_date("dates").alias("day")).where("day IS NOT NULL")
    around = Window.partitionBy("part").orderBy(order_by)

    def gap(start: int, end: int) -> Column:
        side = F.array_sort(F.collect_list("day").over(around.rowsBetween(start, end)))
        return F.datediff(F.get(side, F.floor((F.size(side) - 1) / 2).cast("int")), "day")

    rows = _with_neighbours(dated, order_by, reach).withColumns({"before": gap(-reach, -1), "after": gap(1, reach)})
    late = F.least("before", "after").cast("bigint")
    return rows.where(~F.col("guest")).select(order_by, F.col("day").cast("string").alias("dates"), late.alias("days_late")).where(F.col("days_late") >= days)


@F.pandas_udf(StringType())
def _folded(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).casefold()))


def company_aliases(df: DataFrame) -> DataFrame:
    """One row per cleaned employer name: company, postings and canonical, the employer's commonest spelling.

    Names that differ only in case, Unicode form or white space are one employer; ties go to the
    smallest spelling.  Postings are counted first, so only distinct names are compared.
    """
    names = drop_blank_company(df.select("company")).groupBy("company").agg(F.count("*").alias("postings"))
    employer = Window.partitionBy("_employer")
    commonest = F.min_by("company", F.struct(-F.col("postings"), F.col("company"))).over(employer)
    keyed = names.withColumn("_employer", F.regexp_replace(_folded("company"), r"(?U)\s+", " "))
    return keyed.select("company", "postings", commonest.alias("canonical"))


def skill_demand_by_month(df: DataFrame) -> DataFrame:
    """month, Skill, Count and Share: postings of a month that name a skill, and their share of all of the month.

    Postings without a readable date or an employer are left out.
    """
    kept = drop_blank_company(spread_for_cpu(df.select("company", "job_description", "dates")))
    dated = kept.withColumn("month", F.substring(normalize_date("dates"), 1, 7)).where("month IS NOT NULL")
    tagged = stored(with_tags(dated, "job_description", {"skills": SKILL_RULES}).select("month", "skills"))
    months = tagged.groupBy("month").agg(F.count("*").alias("_all"))
    return exploded_counts(tagged, "skills", "Skill", by="month").join(months, "month").select("month", "Skill", "Count", (F.col("Count") / F.col("_all")).alias("Share"))
