"""Cleaning of raw evaluation rows into the 21-column clean table.

The steps run in a fixed order, each a lazy ``DataFrame -> DataFrame``:

1. ``dedup_evaluations``: first delivered row per evaluation ID.
2. ``parse_evaluation_dates``: strict ``yyyy-MM-dd`` parsing, never failing.
3. ``impute_missing_values``: ``Unknown`` supervisor; CSAT from group or global medians.
4. ``validate_evaluations``: the seven validity rules on raw values.
5. ``normalize_labels``: trimmed, title-cased labels.
6. ``derive_columns``: calendar parts, score category and 0/1 flags.

Imputation and validation see the raw labels, so ``' PASS '`` stays invalid
although it reads ``Pass`` afterwards.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise import schema
from scorewise.config import BUSINESS_COLUMNS, DEFAULTS, LABEL_COLUMNS, MISSING_TOKENS, QualityConfig
from scorewise.functions.dates import day_name, month_name, parse_iso_date
from scorewise.functions.numeric import band
from scorewise.functions.text import normalize_label
from scorewise.operators.measures import side_by_side
from scorewise.sources.files import spread
from scorewise.sources.store import materialize

RAW_COLUMNS = tuple(BUSINESS_COLUMNS) + ("_row_order",)


def dedup_evaluations(raw: DataFrame, extra: tuple = ()) -> DataFrame:
    """Keep, per Evaluation_ID, the row with the smallest ``_row_order``, with the columns ``extra``.

    All null IDs form one group. Rows are hash-partitioned by ID once and
    each partition is sorted by (ID, delivery order); nearly every ID is
    unique, so a map-side combine would save little, and a sort-based
    window keeps wide rows out of aggregation buffers. Rows are dealt out before the
    window, which would otherwise sort each input split as well, and over as many
    tasks as they call for. So the memory of a task doesn't grow with the table.
    """
    w = Window.partitionBy("Evaluation_ID").orderBy("_row_order")
    return spread(raw, "Evaluation_ID").withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*RAW_COLUMNS, *extra)


def parse_evaluation_dates(df: DataFrame, date_col: str = "Date") -> DataFrame:
    """Replace the text date with a date; unparseable values become null."""
    return df.withColumn(date_col, parse_iso_date(date_col))


# ---------------------------------------------------------------- imputation

def value_histogram(df: DataFrame, value: str, keys: tuple = ()) -> DataFrame:
    """Row count per (keys, value) over non-null values; keys may be null.

    A histogram is what medians are computed from: it collapses each group to
    at most one row per distinct value before the shuffle, so a hot key that
    holds a third of all rows costs no more than a quiet one.
    """
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))


def medians_from_histogram(hist: DataFrame, value: str, keys: tuple = (), count_col: str = "_n") -> DataFrame:
    """Exact median per key from a histogram: one row per key with ``_count`` and ``_median``.

    With an even count the median is the mean of the two middle values. The
    window runs over distinct values of each key, never over raw rows.
    """
    w = Window.partitionBy(*keys).orderBy(value)
    running = F.sum(count_col).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum(count_col).over(Window.partitionBy(*keys))
    h = hist.select(*keys, value, count_col, running.alias("_cum"), total.alias("_count"))
    lo = F.floor((F.col("_count") + 1) / 2)
    hi = F.floor(F.col("_count") / 2) + 1

    def at(pos: Column) -> Column:
        return F.max(F.when((F.col("_cum") - F.col(count_col) < pos) & (F.col("_cum") >= pos), F.col(value)))

    agg = h.groupBy(*keys).agg(
        F.max("_count").alias("_count"), at(lo).alias("_lo"), at(hi).alias("_hi")
    )
    return agg.select(*keys, "_count", ((F.col("_lo") + F.col("_hi")) / F.lit(2.0)).alias("_median"))


def group_csat_medians(hist: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    """Median CSAT per (Agent, Process), for groups with enough values, from counts per group and value."""
    keyed = hist.where(F.col("Agent").isNotNull() & F.col("Process").isNotNull())
    medians = medians_from_histogram(keyed, "Customer_Satisfaction", ("Agent", "Process"))
    return medians.where(F.col("_count") >= config.imputation_min_values).select("Agent", "Process", F.col("_median").alias("_group_median"))


def overall_csat_median(hist: DataFrame) -> DataFrame:
    """Median CSAT of all rows, from counts per value."""
    return medians_from_histogram(hist, "Customer_Satisfaction").select(F.col("_median").alias("_global_median"))


def medians_from_csat_histogram(hist: DataFrame, config: QualityConfig = DEFAULTS):
    """Group medians per (Agent, Process) and the global median from one histogram.

    ``hist`` counts CSAT values per raw (Agent, Process), null keys included;
    the global histogram is its sum over keys, so a stored histogram serves both.
    """
    return group_csat_medians(hist, config), overall_csat_median(hist.groupBy("Customer_Satisfaction").agg(F.sum("_n").alias("_n")))


def csat_fill_values(df: DataFrame, config: QualityConfig = DEFAULTS):
    """Group medians of CSAT per raw (Agent, Process) and the global median.

    The global median is read before the rows are filled, in a job of its own. So it has
    its own counts, one per distinct value: counts per group grow with the table, and
    reports that don't use the CSAT need none of them.
    """
    v = "Customer_Satisfaction"
    return group_csat_medians(value_histogram(df, v, ("Agent", "Process")), config), overall_csat_median(value_histogram(df, v))


def fill_csat(missing: DataFrame, group_medians: DataFrame, global_median: DataFrame) -> DataFrame:
    """Fill the CSAT of rows that lack it: group median, else global median.

    Only rows with a null CSAT take part in the join, so the fact rows that
    already carry a value are never shuffled for imputation. The group side
    is an aggregate (one row per group), which AQE broadcasts when its
    measured size allows. The global median is one number, read from its
    one-row aggregate and applied as a literal.
    """
    row = global_median.first()
    overall = F.lit(row[0] if row is not None else None).cast("double")
    filled = missing.join(group_medians, ["Agent", "Process"], "left")
    return filled.withColumn(
        "Customer_Satisfaction",
        F.coalesce(F.col("Customer_Satisfaction"), F.col("_group_median"), overall),
    ).drop("_group_median")


def impute_missing_values(df: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    """Unknown supervisor for nulls; median CSAT for missing satisfaction.

    Existing values never change. Medians use raw label text and include
    out-of-range values and rows that later prove invalid.
    """
    cols = df.columns
    group, overall = csat_fill_values(df, config)
    has = df.where(F.col("Customer_Satisfaction").isNotNull())
    missing = df.where(F.col("Customer_Satisfaction").isNull())
    return name_unknown_supervisors(has.unionByName(fill_csat(missing, group, overall).select(*cols)), config)


def name_unknown_supervisors(df: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    return df.withColumn("Supervisor", F.coalesce("Supervisor", F.lit(config.unknown_supervisor)))


# ---------------------------------------------------------------- validity

def validity_rules(config: QualityConfig = DEFAULTS) -> dict[str, Column]:
    """What each checked column must fulfil; a null breaks its rule."""
    return {
        "Date": F.col("Date").isNotNull(),
        "Evaluation_Score": F.col("Evaluation_Score").between(0, 100),
        "Customer_Satisfaction": F.col("Customer_Satisfaction").between(1, 5),
        "Resolution_Time_Min": F.col("Resolution_Time_Min") > 0,
        "Errors": F.col("Errors") >= 0,
        "Critical_Error": F.col("Critical_Error").isin(*config.allowed_critical),
        "Status": F.col("Status").isin(*config.allowed_status),
    }


def validity_rule(config: QualityConfig = DEFAULTS) -> Column:
    """True only when all rules hold; a null in any checked field gives false."""
    return F.coalesce(reduce(and_, validity_rules(config).values()), F.lit(False))


def validate_evaluations(df: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    return df.withColumn("data_valid", validity_rule(config))


def normalize_labels(df: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    present = [c for c in LABEL_COLUMNS if c in df.columns]
    return df.withColumns({c: normalize_label(c, config.null_label) for c in present})


def qa_category(score: Column, config: QualityConfig = DEFAULTS) -> Column:
    return band(score, config.category_bounds, config.category_floor_label, config.category_null_label)


def derive_columns(df: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    d = F.col("Date")
    return df.withColumns({
        "Week": F.weekofyear(d).cast("int"),
        "Month": F.month(d).cast("int"),
        "Month_Name": month_name(d),
        "Year": F.year(d).cast("int"),
        "Day_of_Week": day_name(d),
        "QA_Category": qa_category(F.col("Evaluation_Score"), config),
        "Critical_Error_Flag": F.when(F.col("Critical_Error") == "Yes", 1).otherwise(0).cast("int"),
        "Pass_Flag": F.when(F.col("Status") == "Pass", 1).otherwise(0).cast("int"),
    })


def finish_clean(df: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    """Steps 4-6 over rows whose CSAT is already filled."""
    return derive_columns(normalize_labels(validate_evaluations(df, config), config), config)


def deduplicated(raw: DataFrame, extra: tuple = ()) -> DataFrame:
    """Deduplicated rows with parsed dates, computed once for the steps that reuse them."""
    return materialize(parse_evaluation_dates(dedup_evaluations(raw, extra)))


def clean_evaluations(raw: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    """The 21-column clean table: one row per distinct ID, invalid rows flagged.

    The deduplicated rows feed three consumers (the CSAT histogram, rows with
    a CSAT, rows without), so they are materialised once rather than
    recomputed per consumer.
    """
    df = impute_missing_values(deduplicated(raw), config)
    return finish_clean(df, config).select(*schema.CLEAN_COLUMNS)


def valid_evaluations(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("data_valid"))


def cleaning_audit(raw: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    """One row counting what cleaning removed, filled and flagged."""
    raw_counts = raw.agg(
        F.count(F.lit(1)).alias("Input_Rows"),
        F.count_distinct(F.struct(*BUSINESS_COLUMNS)).alias("_distinct_rows"),
    )
    deduped = deduplicated(raw)
    dedup_counts = deduped.agg(
        F.count(F.lit(1)).alias("Total_Rows"),
        F.count_if(F.col("Date").isNull()).alias("Invalid_Dates"),
        F.count_if(F.col("Supervisor").isNull()).alias("Supervisors_Filled"),
        F.count_if(F.col("Customer_Satisfaction").isNull()).alias("_csat_null"),
    )
    clean = finish_clean(impute_missing_values(deduped, config), config)
    clean_counts = clean.agg(
        F.count_if(F.col("data_valid")).alias("Valid_Rows"),
        F.count_if(~F.col("data_valid")).alias("Invalid_Rows"),
        F.count_if(F.col("Customer_Satisfaction").isNotNull()).alias("_csat_after"),
        F.count(F.lit(1)).alias("_clean_rows"),
    )
    joined = side_by_side(raw_counts, dedup_counts, clean_counts)
    csat_before = F.col("Total_Rows") - F.col("_csat_null")
    return joined.select(
        F.col("Input_Rows").cast("long"),
        (F.col("Input_Rows") - F.col("_distinct_rows")).cast("long").alias("Identical_Rows_Removed"),
        (F.col("_distinct_rows") - F.col("Total_Rows")).cast("long").alias("Duplicate_IDs_Removed"),
        F.col("Invalid_Dates").cast("long"),
        F.col("Supervisors_Filled").cast("long"),
        (F.col("_csat_after") - csat_before).cast("long").alias("CSAT_Filled"),
        F.col("Valid_Rows").cast("long"),
        F.col("Invalid_Rows").cast("long"),
        F.col("_clean_rows").cast("long").alias("Total_Rows"),
    )


# ---------------------------------------------------------------- SQL statements of the same results, for tests
# DuckDB statements of the same cleaning over the table ``qa_evaluations``,
# used by the tests as an independent statement of the rules. The common
# table expressions end in ``clean`` (21 columns) and ``valid``.

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def sql_round_even(x: str, places: int = 2) -> str:
    """SQL text rounding half to even on the scaled double, as ``round_even``."""
    return f"(round_even(round(({x}) * 1e{places}, 9), 0) / 1e{places} + 0.0)"


def sql_round_half_up(x: str, places: int = 2) -> str:
    """SQL text rounding half away from zero on the scaled double, as ``round_half_up``."""
    return f"(sign({x}) * floor(round(abs({x}) * 1e{places}, 9) + 0.5) / 1e{places} + 0.0)"


def sql_mean(c: str) -> str:
    """SQL text of ``mean_of``: exact decimal sum, one double division."""
    return f"(CAST(sum(CAST({c} AS DECIMAL(20,6))) AS DOUBLE) / nullif(count({c}), 0))"


def sql_flag_pct(flag: str) -> str:
    """SQL text of ``flag_mean_pct``: mean of a 0/1 flag times 100."""
    return f"(CAST(sum({flag}) AS DOUBLE) / nullif(count({flag}), 0) * 100.0)"


def sql_pct(hits: str, rows: str = "count(*)") -> str:
    """SQL text of ``pct_of``: 100 * hits / rows."""
    return f"(CAST({hits} AS DOUBLE) * 100.0 / nullif({rows}, 0))"


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}"


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


def _norm(c: str) -> str:
    stripped = rf"regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
    return (
        rf"coalesce(array_to_string(list_transform(regexp_extract_all({stripped}, '(\p{{L}}+|\P{{L}}+)'), "
        rf"lambda x: CASE WHEN regexp_matches(x, '^\p{{L}}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), ''), 'Nan') AS {c}"
    )


CLEAN_EVALUATIONS_CTE = f"""
WITH raw AS (
  SELECT Evaluation_ID, {_tok('Date')}, {_tok('Agent')}, {_tok('Team')}, {_tok('Supervisor')},
         {_tok('Process')}, {_nan('Evaluation_Score')}, Errors, {_tok('Critical_Error')},
         {_nan('Customer_Satisfaction')}, {_nan('Resolution_Time_Min')}, {_tok('Status')}, _row_order
  FROM qa_evaluations
),
dedup AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Evaluation_ID ORDER BY _row_order) AS _rn FROM raw
  ) WHERE _rn = 1
),
dated AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(Date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) END AS Date)
  FROM dedup
),
grp AS (
  SELECT Agent, Process, count(Customer_Satisfaction) AS n,
         list_sort(list(Customer_Satisfaction) FILTER (WHERE Customer_Satisfaction IS NOT NULL)) AS l
  FROM dated WHERE Agent IS NOT NULL AND Process IS NOT NULL
  GROUP BY Agent, Process
),
grp_median AS (
  SELECT Agent, Process, (l[(n + 1) // 2] + l[n // 2 + 1]) / 2.0 AS m FROM grp WHERE n >= 3
),
overall AS (
  SELECT (l[(n + 1) // 2] + l[n // 2 + 1]) / 2.0 AS gm FROM (
    SELECT count(Customer_Satisfaction) AS n,
           list_sort(list(Customer_Satisfaction) FILTER (WHERE Customer_Satisfaction IS NOT NULL)) AS l
    FROM dated)
),
imputed AS (
  SELECT d.* REPLACE (
    coalesce(d.Supervisor, 'Unknown') AS Supervisor,
    CASE WHEN d.Customer_Satisfaction IS NOT NULL THEN d.Customer_Satisfaction
         ELSE coalesce(g.m, (SELECT gm FROM overall)) END AS Customer_Satisfaction)
  FROM dated d LEFT JOIN grp_median g ON d.Agent = g.Agent AND d.Process = g.Process
),
validated AS (
  SELECT *, coalesce(Date IS NOT NULL AND Evaluation_Score BETWEEN 0 AND 100
                     AND Customer_Satisfaction BETWEEN 1 AND 5 AND Resolution_Time_Min > 0
                     AND Errors >= 0 AND Critical_Error IN ('Yes', 'No') AND Status IN ('Pass', 'Fail'),
                     false) AS data_valid
  FROM imputed
),
normalized AS (
  SELECT * REPLACE ({_norm('Agent')}, {_norm('Team')}, {_norm('Supervisor')}, {_norm('Process')},
                    {_norm('Critical_Error')}, {_norm('Status')})
  FROM validated
),
derived AS (
  SELECT *,
         CAST(weekofyear(Date) AS INTEGER) AS Week, CAST(month(Date) AS INTEGER) AS Month,
         monthname(Date) AS Month_Name, CAST(year(Date) AS INTEGER) AS Year, dayname(Date) AS Day_of_Week,
         CASE WHEN Evaluation_Score >= 95 THEN 'Excellent' WHEN Evaluation_Score >= 90 THEN 'Good'
              WHEN Evaluation_Score >= 85 THEN 'Meets Target' WHEN Evaluation_Score IS NULL THEN 'Unknown'
              ELSE 'Below Target' END AS QA_Category,
         CAST(CASE WHEN Critical_Error = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS Critical_Error_Flag,
         CAST(CASE WHEN Status = 'Pass' THEN 1 ELSE 0 END AS INTEGER) AS Pass_Flag
  FROM normalized
),
clean AS (SELECT * EXCLUDE (_row_order) FROM derived),
valid AS (SELECT * FROM clean WHERE data_valid)
"""

CLEAN_EVALUATIONS_SQL = CLEAN_EVALUATIONS_CTE + "SELECT * FROM clean"
READ_RAW_EVALUATIONS_SQL = CLEAN_EVALUATIONS_CTE + "SELECT * FROM raw"
DEDUP_EVALUATIONS_SQL = CLEAN_EVALUATIONS_CTE + "SELECT * FROM dedup"
PARSE_EVALUATION_DATES_SQL = CLEAN_EVALUATIONS_CTE + "SELECT * FROM dated"
IMPUTE_MISSING_VALUES_SQL = CLEAN_EVALUATIONS_CTE + "SELECT * FROM imputed"
VALIDATE_EVALUATIONS_SQL = CLEAN_EVALUATIONS_CTE + "SELECT * FROM validated"
NORMALIZE_LABELS_SQL = CLEAN_EVALUATIONS_CTE + "SELECT * FROM normalized"
DERIVE_COLUMNS_SQL = CLEAN_EVALUATIONS_CTE + "SELECT * FROM derived"

CLEANING_AUDIT_SQL = CLEAN_EVALUATIONS_CTE + f"""
SELECT CAST((SELECT count(*) FROM raw) AS BIGINT) AS Input_Rows,
       CAST((SELECT count(*) FROM raw) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(BUSINESS_COLUMNS)} FROM raw)) AS BIGINT)
         AS Identical_Rows_Removed,
       CAST((SELECT count(*) FROM (SELECT DISTINCT {', '.join(BUSINESS_COLUMNS)} FROM raw)) - (SELECT count(*) FROM dedup) AS BIGINT)
         AS Duplicate_IDs_Removed,
       CAST((SELECT count(*) FILTER (WHERE Date IS NULL) FROM dated) AS BIGINT) AS Invalid_Dates,
       CAST((SELECT count(*) FILTER (WHERE Supervisor IS NULL) FROM dated) AS BIGINT) AS Supervisors_Filled,
       CAST((SELECT count(Customer_Satisfaction) FROM imputed) - (SELECT count(Customer_Satisfaction) FROM dated) AS BIGINT) AS CSAT_Filled,
       CAST((SELECT count(*) FILTER (WHERE data_valid) FROM clean) AS BIGINT) AS Valid_Rows,
       CAST((SELECT count(*) FILTER (WHERE NOT data_valid) FROM clean) AS BIGINT) AS Invalid_Rows,
       CAST((SELECT count(*) FROM clean) AS BIGINT) AS Total_Rows
"""
VALID_EVALUATIONS_SQL = CLEAN_EVALUATIONS_CTE + "SELECT * FROM valid"
