"""Data-quality profile of the raw export, before any cleaning.

Every check of the profile comes from one wide aggregate over the raw rows
(one scan, partial aggregation), plus one grouped pass for duplicates. The
per-check queries select from these one-row profiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewise.config import BUSINESS_COLUMNS, DEFAULTS, QualityConfig
from scorewise.functions.dates import parse_iso_date
from scorewise.functions.numeric import band, round_even
from scorewise.operators.cleaning import CLEAN_EVALUATIONS_CTE, sql_round_even
from scorewise.operators.measures import side_by_side

RANGE_CHECKS = (
    # column, rule for an invalid value (null counts only where stated)
    ("Evaluation_Score", lambda c: c.isNull() | ~c.between(0, 100)),
    ("Customer_Satisfaction", lambda c: c.isNull() | ~c.between(1, 5)),
    ("Resolution_Time_Min", lambda c: c <= 0),
    ("Errors", lambda c: c < 0),
)


def _category_checks(config: QualityConfig):
    return (("Critical_Error", config.allowed_critical), ("Status", config.allowed_status))


def raw_profile(raw: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    """One row holding every single-pass check of the raw table.

    Rows are counted per spelling of the two category columns first. Collecting the spellings keeps
    an aggregate from being compiled, so that part runs over these few counts.
    """
    d = parse_iso_date("Date")
    counts = {"rows": F.count(F.lit(1)), **{f"missing__{c}": F.count_if(F.col(c).isNull()) for c in BUSINESS_COLUMNS}}
    lowest, highest = {"date_min": F.min(d)}, {"date_max": F.max(d)}
    for c, bad in RANGE_CHECKS:
        counts[f"invalid__{c}"] = F.count_if(F.coalesce(bad(F.col(c)), F.lit(False)))
        lowest[f"min__{c}"], highest[f"max__{c}"] = F.min(c).cast("double"), F.max(c).cast("double")
    for c, allowed in _category_checks(config):
        counts[f"invalid__{c}"] = F.count_if(~F.coalesce(F.col(c).isin(*allowed), F.lit(False)))
    counts["invalid__Date"] = F.count_if(d.isNull())
    categories = [c for c, _ in _category_checks(config)]
    found = raw.groupBy(*categories).agg(*(v.alias(k) for k, v in (counts | lowest | highest).items()))
    return found.agg(
        *(F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in counts), *(F.min(k).alias(k) for k in lowest), *(F.max(k).alias(k) for k in highest),
        *(F.sort_array(F.collect_set(c)).alias(f"values__{c}") for c in categories))


def duplicate_profile(raw: DataFrame) -> DataFrame:
    """Copies beyond the first, over all 12 business columns and over the ID.

    Grouping by the 12 columns collapses copies in each map task; the
    second grouping runs over distinct rows only. Nulls compare equal.
    """
    distinct_rows = raw.groupBy(*BUSINESS_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = distinct_rows.groupBy("Evaluation_ID").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    totals = per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("_total"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).alias("_distinct"),
        F.count(F.lit(1)).alias("_ids"),
    )
    return totals.select(
        (F.col("_total") - F.col("_distinct")).cast("long").alias("Full_Duplicate_Rows"),
        (F.col("_total") - F.col("_ids")).cast("long").alias("Duplicate_Evaluation_IDs"),
    )


def dq_dimensions(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).cast("long").alias("Total_Records")).select(
        "Total_Records",
        F.lit(len(BUSINESS_COLUMNS)).cast("int").alias("Total_Columns"),
        F.array(*[F.lit(c) for c in BUSINESS_COLUMNS]).alias("Column_Names"),
    )


def dq_duplicates(raw: DataFrame) -> DataFrame:
    return duplicate_profile(raw)


def _missing_rows(profile: DataFrame) -> DataFrame:
    entries = [
        F.struct(F.lit(c).alias("Column"), F.col(f"missing__{c}").cast("long").alias("Missing_Count"))
        for c in BUSINESS_COLUMNS
    ]
    total = sum((F.col(f"missing__{c}") for c in BUSINESS_COLUMNS), F.lit(0)).cast("long")
    return profile.select(F.col("rows"), total.alias("Total_Missing"), F.inline(F.array(*entries)))


def dq_missing_values(raw: DataFrame) -> DataFrame:
    m = _missing_rows(raw_profile(raw))
    pct = F.coalesce(round_even(F.try_divide(F.col("Missing_Count").cast("double"), F.col("rows")) * 100.0), F.lit(0.0))
    return m.select("Column", "Missing_Count", pct.alias("Missing_Pct"), "Total_Missing")


def dq_range_checks(raw: DataFrame) -> DataFrame:
    p = raw_profile(raw)
    entries = [
        F.struct(
            F.lit(c).alias("Column"),
            F.col(f"invalid__{c}").cast("long").alias("Invalid_Count"),
            F.col(f"min__{c}").alias("Min_Found"),
            F.col(f"max__{c}").alias("Max_Found"),
        )
        for c, _ in RANGE_CHECKS
    ]
    return p.select(F.inline(F.array(*entries)))


def dq_categories(raw: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    p = raw_profile(raw, config)
    entries = [
        F.struct(
            F.lit(c).alias("Column"),
            F.col(f"invalid__{c}").cast("long").alias("Invalid_Count"),
            F.col(f"values__{c}").alias("Values_Found"),
        )
        for c, _ in _category_checks(config)
    ]
    return p.select(F.inline(F.array(*entries)))


def dq_dates(raw: DataFrame) -> DataFrame:
    return raw_profile(raw).select(
        F.col("invalid__Date").cast("long").alias("Invalid_Dates"),
        F.col("date_min").alias("Date_Min"),
        F.col("date_max").alias("Date_Max"),
    )


def _issues(p: DataFrame) -> Column:
    total = F.col("Full_Duplicate_Rows")
    for c in BUSINESS_COLUMNS:
        total = total + F.col(f"missing__{c}")
    for c, _ in RANGE_CHECKS:
        total = total + F.col(f"invalid__{c}")
    for c in ("Critical_Error", "Status", "Date"):
        total = total + F.col(f"invalid__{c}")
    return total.cast("long")


def _with_score(profile: DataFrame, dups: DataFrame, config: QualityConfig) -> DataFrame:
    p = side_by_side(profile, dups)
    p = p.withColumn("Total_Issues", _issues(p))
    ratio = F.try_divide(F.col("Total_Issues").cast("double"), F.col("rows"))
    score = F.when(F.col("rows") > 0, round_even(F.greatest(F.lit(0.0), F.lit(1.0) - ratio) * 100.0)).otherwise(F.lit(0.0))
    p = p.withColumn("Quality_Score", score)
    return p.withColumn("Tier", band(F.col("Quality_Score"), config.quality_tiers, config.quality_floor_tier))


def dq_score(raw: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    p = _with_score(raw_profile(raw, config), duplicate_profile(raw), config)
    return p.select("Total_Issues", "Quality_Score", "Tier")


REPORT_METRICS = (
    # metric label, profile column, category
    ("Total Records", "rows", "Dimensions"),
    ("Total Columns", None, "Dimensions"),
    ("Full Duplicate Rows", "Full_Duplicate_Rows", "Duplicates"),
    ("Duplicate Evaluation IDs", "Duplicate_Evaluation_IDs", "Duplicates"),
    ("Total Missing Values", "_total_missing", "Missing Values"),
    ("Invalid QA Scores", "invalid__Evaluation_Score", "Validation"),
    ("Invalid CSAT", "invalid__Customer_Satisfaction", "Validation"),
    ("Invalid Resolution Time", "invalid__Resolution_Time_Min", "Validation"),
    ("Invalid Errors Column", "invalid__Errors", "Validation"),
    ("Invalid Critical Error", "invalid__Critical_Error", "Validation"),
    ("Invalid Status", "invalid__Status", "Validation"),
    ("Invalid Dates", "invalid__Date", "Validation"),
)


def dq_report(raw: DataFrame, generated_at: str, config: QualityConfig = DEFAULTS) -> DataFrame:
    """The long-form report: 16 fixed metrics and one missing count per column.

    ``generated_at`` is a parameter, so reruns over the same input give the
    same rows.
    """
    p = _with_score(raw_profile(raw, config), duplicate_profile(raw), config)
    p = p.withColumn("_total_missing", sum((F.col(f"missing__{c}") for c in BUSINESS_COLUMNS), F.lit(0)))

    def entry(metric: str, value: Column | None, text: Column | None, category: str) -> Column:
        return F.struct(
            F.lit(metric).alias("Metric"),
            (value if value is not None else F.lit(None)).cast("double").alias("Value"),
            (text if text is not None else F.lit(None)).cast("string").alias("Value_Text"),
            F.lit(category).alias("Category"),
        )

    entries = [entry("Report Generated At", None, F.lit(generated_at), "Info")]
    for metric, col, cat in REPORT_METRICS:
        value = F.lit(len(BUSINESS_COLUMNS)) if col is None else F.col(col)
        entries.append(entry(metric, value, None, cat))
    entries += [
        entry("Date Range Start", None, F.date_format("date_min", "yyyy-MM-dd"), "Date Range"),
        entry("Date Range End", None, F.date_format("date_max", "yyyy-MM-dd"), "Date Range"),
        entry("DATA QUALITY SCORE (%)", F.col("Quality_Score"), None, "Overall"),
    ]
    entries += [entry(f"Missing — {c}", F.col(f"missing__{c}"), None, "Missing by Column") for c in BUSINESS_COLUMNS]
    return p.select(F.inline(F.array(*entries)))


# ---------------------------------------------------------------- SQL statements of the same results, for tests
# DuckDB statements of the raw checks; ``raw`` is the token-mapped raw table.

DQ_MISSING_VALUES_SQL = CLEAN_EVALUATIONS_CTE + """,
m AS (
  SELECT count(*) AS n, {counts} FROM raw
),
u AS (UNPIVOT m ON {cols} INTO NAME "Column" VALUE Missing_Count)
SELECT "Column", CAST(Missing_Count AS BIGINT) AS Missing_Count,
       CASE WHEN n = 0 THEN 0.0 ELSE {pct} END AS Missing_Pct,
       CAST(sum(Missing_Count) OVER () AS BIGINT) AS Total_Missing
FROM u
""".format(
    counts=", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in BUSINESS_COLUMNS),
    cols=", ".join(BUSINESS_COLUMNS),
    pct=sql_round_even("CAST(Missing_Count AS DOUBLE) / n * 100.0"),
)

DQ_DUPLICATES_SQL = CLEAN_EVALUATIONS_CTE + f"""
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(BUSINESS_COLUMNS)} FROM raw)) AS BIGINT) AS Full_Duplicate_Rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT Evaluation_ID FROM raw)) AS BIGINT) AS Duplicate_Evaluation_IDs
FROM raw
"""

DQ_RANGE_CHECKS_SQL = CLEAN_EVALUATIONS_CTE + """
SELECT 'Evaluation_Score' AS Column, CAST(count(*) FILTER (WHERE Evaluation_Score IS NULL OR NOT Evaluation_Score BETWEEN 0 AND 100) AS BIGINT) AS Invalid_Count,
       CAST(min(Evaluation_Score) AS DOUBLE) AS Min_Found, CAST(max(Evaluation_Score) AS DOUBLE) AS Max_Found FROM raw
UNION ALL
SELECT 'Customer_Satisfaction', CAST(count(*) FILTER (WHERE Customer_Satisfaction IS NULL OR NOT Customer_Satisfaction BETWEEN 1 AND 5) AS BIGINT),
       CAST(min(Customer_Satisfaction) AS DOUBLE), CAST(max(Customer_Satisfaction) AS DOUBLE) FROM raw
UNION ALL
SELECT 'Resolution_Time_Min', CAST(count(*) FILTER (WHERE Resolution_Time_Min <= 0) AS BIGINT),
       CAST(min(Resolution_Time_Min) AS DOUBLE), CAST(max(Resolution_Time_Min) AS DOUBLE) FROM raw
UNION ALL
SELECT 'Errors', CAST(count(*) FILTER (WHERE Errors < 0) AS BIGINT),
       CAST(min(Errors) AS DOUBLE), CAST(max(Errors) AS DOUBLE) FROM raw
"""

DQ_CATEGORIES_SQL = CLEAN_EVALUATIONS_CTE + """
SELECT 'Critical_Error' AS Column,
       CAST(count(*) FILTER (WHERE Critical_Error IS NULL OR Critical_Error NOT IN ('Yes', 'No')) AS BIGINT) AS Invalid_Count,
       coalesce(list_sort(list(DISTINCT Critical_Error) FILTER (WHERE Critical_Error IS NOT NULL)), []) AS Values_Found FROM raw
UNION ALL
SELECT 'Status',
       CAST(count(*) FILTER (WHERE Status IS NULL OR Status NOT IN ('Pass', 'Fail')) AS BIGINT),
       coalesce(list_sort(list(DISTINCT Status) FILTER (WHERE Status IS NOT NULL)), []) FROM raw
"""

DQ_DATES_SQL = CLEAN_EVALUATIONS_CTE + """
SELECT CAST(count(*) FILTER (WHERE Date IS NULL) AS BIGINT) AS Invalid_Dates, min(Date) AS Date_Min, max(Date) AS Date_Max
FROM (SELECT CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) END AS Date FROM raw)
"""
