"""Job postings: company cleaning, description tagging, salary parsing and imputation, group
fill of company facts, and the job reports.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kempt.functions.dates import normalize_date
from kempt.functions.money import salary_amount, salary_currency, salary_unit
from kempt.functions.numbers import coerce_year, lenient_number
from kempt.functions.tagging import first_match, with_tags
from kempt.functions.text import blank_to_null, clean_company
from kempt.functions.vocabulary import BENEFIT_RULES, EXPERIENCE_RULES, JOB_TYPE_RULES, SKILL_RULES
from kempt.operators.cleaning import donor_medians, drop_columns, fill_within_group, impute_group_median
from kempt.operators.profiling import basic_info, data_types, missing_by_column, null_counts, numeric_stats, one_row
from kempt.operators.reporting import (
    equal_width_histogram,
    exploded_counts,
    metric_rows,
    ranked_top,
    ranked_top_per_group,
    value_counts,
)
from kempt.operators.stats import describe_stats, exact_quantiles
from kempt.plans.products import require_columns
from kempt.session import spread_for_cpu

INDEX_COLUMNS = ("_c0", "Unnamed: 0")
REQUIRED_COLUMNS = [
    "company", "company_rating", "job_title", "job_description", "salary_estimate",
    "company_size", "company_type", "company_sector", "company_industry",
    "company_founded", "company_revenue", "dates",
]
COMPANY_FACTS = ["company_size", "company_type", "company_sector", "company_industry"]
TAG_COLUMNS = ["skills", "experience_level", "job_type", "benefits"]
SALARY_COLUMNS = ["salary_estimate", "salary_unit", "currency"]
CLEAN_COLUMNS = [
    "company", "company_rating", "job_title", "salary_estimate",
    *COMPANY_FACTS, "company_founded", "company_revenue", "dates",
    *TAG_COLUMNS, "salary_unit", "currency",
]
IMPUTE_KEYS = ["company", "job_title", "experience_level"]
ORDER = ("row_id",)


def drop_index_column(df: DataFrame) -> DataFrame:
    """Remove the export's index column (``_c0``, or ``Unnamed: 0``) when present."""
    return drop_columns(df, *INDEX_COLUMNS)


def with_clean_company(df: DataFrame) -> DataFrame:
    """company with its trailing rating or number removed and white space stripped."""
    return df.withColumn("company", clean_company("company"))


def drop_blank_company(df: DataFrame) -> DataFrame:
    """Clean the company and keep rows whose company is neither NULL nor empty."""
    out = with_clean_company(df)
    return out.where(F.col("company") != "")


def posting_dedup(df: DataFrame, order_by: str = "row_id", ignore: Sequence[str] = ("_c0",)) -> DataFrame:
    """Exact re-scrapes collapsed: one row per distinct raw posting, with its number of copies.

    Two rows are copies when every column except ``order_by`` and ``ignore`` (the exported
    index) is equal, NULLs included.  The kept row takes the smallest ``order_by`` (the first
    copy in file order); ``copies`` counts the rows it stands for.  One aggregation over all
    compared columns with map-side combining, so a posting scraped a million times is reduced
    inside each task before the shuffle.
    """
    skip = {order_by, *ignore}
    compared = [c for c in df.columns if c not in skip]
    collapsed = df.groupBy(*compared).agg(
        F.min(order_by).alias(order_by), F.count(F.lit(1)).alias("copies")
    )
    return collapsed.select(order_by, *compared, "copies")


def parse_description(df: DataFrame, text: str = "job_description") -> DataFrame:
    """Add skills, experience_level, job_type and benefits; a NULL or empty text gives four NULLs."""
    tagged = with_tags(df, text, {"skills": SKILL_RULES, "job_type": JOB_TYPE_RULES, "benefits": BENEFIT_RULES})
    tagged = tagged.withColumn("experience_level", first_match(text, EXPERIENCE_RULES))
    return tagged.select(*df.columns, *TAG_COLUMNS)


def parse_salary(df: DataFrame, column: str = "salary_estimate") -> DataFrame:
    """salary_estimate as a number, plus salary_unit and currency, each read independently."""
    c = F.col(column)
    return df.withColumns({"salary_unit": salary_unit(c), "currency": salary_currency(c)}).withColumn(
        column, salary_amount(c)
    )


def tag_postings(df: DataFrame) -> DataFrame:
    """Every row-local job step: company, rating, tags, salary, year, revenue and date.

    No imputation, no group fill and no dedup, so it also runs on a stream.  The description
    is dropped once tagged.
    """
    require_columns(df, REQUIRED_COLUMNS)
    out = drop_blank_company(drop_index_column(spread_for_cpu(df)))
    out = out.withColumn("company_rating", lenient_number("company_rating"))
    out = parse_salary(parse_description(out))
    out = out.withColumns(
        {
            "company_founded": coerce_year("company_founded"),
            "company_revenue": blank_to_null("company_revenue"),
            "dates": normalize_date("dates"),
        }
    )
    return out.drop("job_description")


def clean_jobs(
    df: DataFrame,
    order_by: Sequence[str] | str = ORDER,
    store: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Cleaned job-posting table (no dedup: repeated postings stay).

    Row-local parsing and tagging first; then the salary imputation, which groups on
    (company, job_title, experience_level), and the company-fact fill, which groups on the
    cleaned company in ``order_by`` order.  ``store`` keeps the tagged rows (``kempt.stored``), so that
    the regex work, by far the most expensive step, runs once although three steps follow: medians and the
    summary of company facts, each from their own columns, and the rows themselves.
    """
    return complete_postings(store(tag_postings(df)), order_by)


def complete_postings(tagged: DataFrame, order_by: Sequence[str] | str = ORDER) -> DataFrame:
    """Tagged postings with missing salaries imputed and missing company facts filled."""
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    filled = fill_within_group(tagged, COMPANY_FACTS, "company", order)
    filled = impute_group_median(filled, "salary_estimate", IMPUTE_KEYS, donors=tagged)
    passthrough = [c for c in filled.columns if c not in CLEAN_COLUMNS and c not in order]
    return filled.select(*order, *CLEAN_COLUMNS, *passthrough)


def filled_values(tagged: DataFrame, order_by: str = "row_id") -> DataFrame:
    """Every value of ``clean_jobs`` that a posting lacked and took from others, with its origin.

    ``tagged``: postings with the company, title and level, their own salary and their own company facts.
    Returns ``order_by``, column (the one filled), amount or value (the filled salary or text), donors (how many
    salaries the median is of; 1 for a text) and donor (the posting that a text was taken from).

    Each fact is filled together with the posting it belongs to, so values and origins can't disagree.
    """
    own = {c: F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("value"), F.col(order_by).alias("donor"))) for c in COMPANY_FACTS}
    filled = fill_within_group(tagged.withColumns(own), COMPANY_FACTS, "company", order_by)
    filled = filled.join(donor_medians(tagged, "salary_estimate", IMPUTE_KEYS), IMPUTE_KEYS, "left")

    def entry(column: str, lacking: Column, **values: Column) -> Column:
        kinds = {"amount": "double", "value": "string", "donors": "bigint", "donor": tagged.schema[order_by].dataType}
        fields = [values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()]
        return F.when(lacking, F.struct(F.lit(column).alias("column"), *fields))

    advertised = F.coalesce(F.col("salary_estimate") > 0, F.lit(False))
    found = [entry("salary_estimate", ~advertised & F.col("_median").isNotNull(), amount=F.col("_median"), donors=F.col("donors"))]
    for c in COMPANY_FACTS:
        fact = F.col(c)
        found.append(entry(c, fact["donor"] != F.col(order_by), value=fact["value"], donors=F.lit(1), donor=fact["donor"]))
    return filled.select(order_by, F.inline(F.array_compact(F.array(*found))))


# ---------------------------------------------------------------- reports over clean_jobs


def _with_salary(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("salary_unit").isNotNull() & F.col("salary_estimate").isNotNull())


def salary_stats_by_unit(clean: DataFrame) -> DataFrame:
    """salary_unit, Stat and Value: count, mean, std, min, 25%, 50%, 75%, max of each unit."""
    stats = describe_stats(_with_salary(clean), "salary_estimate", "salary_unit", ("q25", "q50", "q75"))
    names = [("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"),
             ("25%", "q25"), ("50%", "q50"), ("75%", "q75"), ("max", "max")]
    rows = F.array(*[F.struct(F.lit(n).alias("Stat"), F.col(c).cast("double").alias("Value")) for n, c in names])
    return stats.select("salary_unit", F.inline(rows))


def salary_summary(clean: DataFrame) -> DataFrame:
    """``Median Salary (u)`` and ``Average Salary (u)`` for every unit u that has salaries."""
    rows = _with_salary(clean)
    avg = rows.groupBy("salary_unit").agg(F.avg("salary_estimate").alias("mean"))
    med = exact_quantiles(rows, "salary_estimate", [0.5], "salary_unit", ["median"])
    joined = avg.join(med, "salary_unit")
    metrics = F.array(
        F.struct(F.format_string("Median Salary (%s)", "salary_unit").alias("Metric"), F.col("median").alias("Value")),
        F.struct(F.format_string("Average Salary (%s)", "salary_unit").alias("Metric"), F.col("mean").alias("Value")),
    )
    return joined.select(F.inline(metrics))


def company_sums() -> list[Column]:
    """The aggregates of ``company_summary`` that need no order."""
    return [
        F.avg("company_rating").alias("avg_rating"),
        F.min("company_founded").alias("earliest"),
        F.max("company_founded").alias("latest"),
    ]


def company_summary(clean: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """Avg and Median Company Rating, Earliest and Latest Founded; metrics without data omitted.

    ``sums``: a row with ``company_sums`` if they are known already.
    """
    sums = sums or clean.agg(*company_sums())
    med = exact_quantiles(clean.select("company_rating"), "company_rating", [0.5], None, ["median_rating"])
    joined = sums.select("*", med.select("median_rating").scalar().alias("median_rating"))
    return metric_rows(
        joined,
        [
            ("Avg Company Rating", "avg_rating"),
            ("Median Company Rating", "median_rating"),
            ("Earliest Founded", "earliest"),
            ("Latest Founded", "latest"),
        ],
        drop_null=True,
    )


def jobs_summary(clean: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """Company metrics followed by the per-unit salary metrics (a union keeping every row)."""
    return company_summary(clean, sums).unionByName(salary_summary(clean))


def top_skills(clean: DataFrame, k: int = 10) -> DataFrame:
    """rank, Skill and Count of the ``k`` skills named by the most postings."""
    counts = exploded_counts(clean, "skills", "Skill", "Count")
    return ranked_top(counts, [F.desc("Count"), F.col("Skill")], k).select("rank", "Skill", "Count")


def top_companies(clean: DataFrame, k: int = 10) -> DataFrame:
    """rank, Company and Job_Postings of the ``k`` companies with the most postings."""
    counts = clean.groupBy(F.col("company").alias("Company")).agg(F.count(F.lit(1)).alias("Job_Postings"))
    return ranked_top(counts, [F.desc("Job_Postings"), F.col("Company")], k).select("rank", "Company", "Job_Postings")


def experience_distribution(clean: DataFrame) -> DataFrame:
    """Experience_Level and Count, the NULL level included."""
    return value_counts(clean, "experience_level", "Experience_Level", "Count")


def job_type_distribution(clean: DataFrame) -> DataFrame:
    """Job_Type and Count; a posting counts once for each of its types."""
    return exploded_counts(clean, "job_type", "Job_Type", "Count")


def benefits_distribution(clean: DataFrame) -> DataFrame:
    """Benefit and Count; a posting counts once for each of its benefit categories."""
    return exploded_counts(clean, "benefits", "Benefit", "Count")


def skills_by_experience(clean: DataFrame) -> DataFrame:
    """experience_level, Skill and Count for every (level, skill) pair that occurs."""
    return exploded_counts(clean, "skills", "Skill", "Count", by="experience_level")


def salary_distribution(clean: DataFrame) -> DataFrame:
    """Five-bin salary histogram per unit, each unit with its own edges."""
    return equal_width_histogram(_with_salary(clean), "salary_estimate", "salary_unit", 5, "Salary_Range", "Count")


def salary_distribution_by_level(clean: DataFrame) -> DataFrame:
    """Five-bin salary histogram per (pay unit, experience level), each with its own edges.

    Postings without a level are left out; the per-unit histogram covers them.
    """
    return equal_width_histogram(
        _with_salary(clean), "salary_estimate", ["salary_unit", "experience_level"], 5, "Salary_Range", "Count"
    )


def salary_by_skill(clean: DataFrame) -> DataFrame:
    """salary_unit, Skill, postings, median_salary and mean_salary."""
    rows = _with_salary(clean).where(F.col("skills").isNotNull())
    pairs = rows.select("salary_unit", F.explode(F.split("skills", ", ")).alias("Skill"), "salary_estimate")
    keys = ["salary_unit", "Skill"]
    means = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("postings"), F.avg("salary_estimate").alias("mean_salary"))
    med = exact_quantiles(pairs, "salary_estimate", [0.5], keys, ["median_salary"]).drop("n")
    return means.join(med, keys).select(*keys, "postings", "median_salary", "mean_salary")


COMPANY_FIELDS = ["company_size", "company_type", "company_sector", "company_industry"]


def company_profile(clean: DataFrame, order_by: Sequence[str] | str = ORDER, top_k: int = 3) -> DataFrame:
    """One row per cleaned employer: what it is and what it pays and asks for.

    Columns: company, postings, the filled size, type, sector and industry of its first posting
    in file order, median_salary_per_year and median_salary_per_hour (exact medians of its
    salaries per pay unit, NULL without data) and top_skills (its ``top_k`` most requested
    skills, most postings first and ties by name, joined with ", "; NULL when none).

    Three aggregations keyed by company (combined map-side; quantiles split into value bands;
    the skill ranking keeps at most ``top_k`` rows per company before the shuffle), joined on
    the company.
    """
    order = F.struct(*[F.col(c) for c in ([order_by] if isinstance(order_by, str) else order_by)])
    base = clean.groupBy("company").agg(
        F.count(F.lit(1)).alias("postings"),
        *[F.min_by(c, order).alias(c) for c in COMPANY_FIELDS],
    )
    units = {"per year": "median_salary_per_year", "per hour": "median_salary_per_hour"}
    med = exact_quantiles(_with_salary(clean), "salary_estimate", [0.5], ["company", "salary_unit"], ["m"])
    pay = med.groupBy("company").agg(
        *[F.max(F.when(F.col("salary_unit") == unit, F.col("m"))).alias(name) for unit, name in units.items()]
    )
    counts = exploded_counts(clean, "skills", "Skill", "Count", by="company")
    top = ranked_top_per_group(counts, "company", [F.desc("Count"), F.col("Skill")], top_k)
    skills = top.groupBy("company").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "Skill"))), lambda x: x["Skill"]), ", ")
        .alias("top_skills")
    )
    return (
        base.join(pay, "company", "left")
        .join(skills, "company", "left")
        .select("company", "postings", *COMPANY_FIELDS, *units.values(), "top_skills")
    )


def salary_by_sector(clean: DataFrame) -> DataFrame:
    """Per (company_sector, salary_unit): postings, median, mean, min and max salary."""
    rows = _with_salary(clean)
    keys = ["company_sector", "salary_unit"]
    sums = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg("salary_estimate").alias("mean_salary"),
        F.min("salary_estimate").alias("min_salary"),
        F.max("salary_estimate").alias("max_salary"),
    )
    med = exact_quantiles(rows, "salary_estimate", [0.5], keys, ["median_salary"]).drop("n")
    cond = [sums[k].eqNullSafe(med[k]) for k in keys]
    return sums.join(med, cond).select(
        sums["company_sector"], sums["salary_unit"], "postings", "median_salary", "mean_salary", "min_salary", "max_salary"
    )


def approx_salary_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """salary_unit, n, min, q25, q50, q75, max with sketch-based quartiles (rank error ~ n/accuracy)."""
    rows = _with_salary(clean)
    v = F.col("salary_estimate")
    out = rows.groupBy("salary_unit").agg(
        F.count(v).alias("n"),
        F.min(v).alias("min"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max(v).alias("max"),
    )
    return out.select("salary_unit", "n", "min", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75"])], "max")


def jobs_report(clean: DataFrame, order_by: Sequence[str] | str = ORDER) -> dict[str, DataFrame]:
    """Every job report section, by name, each a lazy DataFrame over ``clean``.

    Numeric_Stats leaves out salary_estimate, which mixes units; it is described per unit in
    Salary_Stats_By_Unit instead.  Sections with a ``salary_unit`` column are per-unit.  Counts and
    sums of whole columns are taken here in one pass for all sections that show them.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    totals = one_row(clean, [*null_counts(clean, order), *company_sums()])
    return {
        "Basic_Info": basic_info(clean, order, totals),
        "Data_Types": data_types(clean, order),
        "Numeric_Stats": numeric_stats(clean, [*order, "salary_estimate"]),
        "Salary_Stats_By_Unit": salary_stats_by_unit(clean),
        "Missing_By_Column": missing_by_column(clean, order, totals),
        "Business_Summary": jobs_summary(clean, totals),
        "Top_Skills": top_skills(clean),
        "Experience_Distribution": experience_distribution(clean),
        "JobType_Distribution": job_type_distribution(clean),
        "Top_Companies": top_companies(clean),
        "Salary_Distribution": salary_distribution(clean),
        "Benefits_Distribution": benefits_distribution(clean),
        "Skills_By_Experience": skills_by_experience(clean),
        "Salary_By_Skill": salary_by_skill(clean),
        "Salary_By_Sector": salary_by_sector(clean),
    }


PER_UNIT_SECTIONS = ("Salary_Stats_By_Unit", "Salary_Distribution")
