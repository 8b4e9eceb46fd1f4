"""The published ``evaluations`` catalog table and the SQL analyses over it.

The table is stored as Parquet partitioned by ``Year`` and ``Month``, so a
filter on those columns prunes whole folders. Each load publishes a new version of it, and
readers see the earlier one until the load is complete. The fifteen stored analyses
read it with ``data_valid`` pushed into the scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scorewise import schema
from scorewise.config import DEFAULTS, QualityConfig
from scorewise.functions.numeric import mean_of
from scorewise.operators import cleaning, sql_analyses
from scorewise.plans.incremental import source_key
from scorewise.plans.versions import current_version, properties, publish_parts, publish_version, read_version, store_part, versions
from scorewise.sources.scratch import released_shuffles
from scorewise.sources.store import dataset_path, materialize, output_counts, write_dataset
from scorewise.sources.tables import read_evaluations_table, table_path

TABLE = "evaluations"

ANALYSES = (
    "kpi_overview", "team_levels", "process_risk", "agent_ranking", "agent_extremes", "monthly_mom",
    "agents_consistently_below", "supervisor_report", "score_histogram", "critical_deep_dive",
    "weekday_pattern", "resolution_quartiles", "csat_by_score_band", "cumulative_pass_rate", "agent_improvement",
)
ANALYSES_AT_ONCE = 4


def publish_evaluations(spark: SparkSession, clean: DataFrame, table: str = TABLE, database: str | None = None) -> DataFrame:
    """Replace the published table with ``clean``; one row of stored counts.

    Counts are read back from the stored table, and the tables of the
    target database are listed after the load as a check that it is there.
    """
    version = publish_version(spark, clean.select(*schema.CLEAN_COLUMNS), table, ("Year", "Month"), database=database)
    listed = {t.name for t in spark.catalog.listTables(database) if not t.isTemporary}
    if table not in listed:
        raise RuntimeError(f"table {table} missing from the catalog after the load")
    return read_version(spark, table, version, database).agg(
        F.count(F.lit(1)).cast("long").alias("Total_Rows"),
        F.count_if(F.col("data_valid")).cast("long").alias("Valid_Rows"),
    ).select(F.lit(table).alias("Table_Name"), "Total_Rows", "Valid_Rows")


def read_published(spark: SparkSession, table: str = TABLE, database: str | None = None, valid_only: bool = True) -> DataFrame:
    df = read_version(spark, table, database=database).select(*schema.CLEAN_COLUMNS)
    return df.where(F.col("data_valid")) if valid_only else df


def run_analysis_suite(spark: SparkSession, out_root: str, table: str = TABLE, database: str | None = None) -> DataFrame:
    """Run the fifteen analyses over the published table and store each result.

    A few run at a time: each ends in small steps that leave most cores idle, which the others use.
    """
    valid = read_published(spark, table, database)
    written = [(name, f"{out_root.rstrip('/')}/{name}") for name in ANALYSES]
    # The setting is made here once, as analyses that change it side by side would undo each other's change.
    with released_shuffles(spark), ThreadPoolExecutor(ANALYSES_AT_ONCE) as pool:
        list(pool.map(lambda to: write_dataset(getattr(sql_analyses, to[0])(valid), to[1]), written))
    return output_counts(spark, written)


def adhoc_sql(spark: SparkSession, statement: str, values: dict | None = None) -> DataFrame:
    """Run a caller's query over the catalog (e.g. ``evaluations``).

    ``values`` fill its named parameters (``:team``) and can't change the statement. Only
    queries run: the statement is read as a subquery, where ``DROP`` or ``INSERT`` is a syntax error.
    """
    return spark.sql(f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)", args=values)


def publish_by_month(spark: SparkSession, raw: DataFrame, table: str, config: QualityConfig = DEFAULTS) -> DataFrame:
    """Publish one version for each month in which rows of ``raw`` arrived; list all versions.

    ``raw`` must carry ``_ingested_at``. A version is the clean table over the rows that had
    arrived by the end of its month. Months that are published already are skipped, unless more
    of their rows have come since.
    """
    arrived = raw.groupBy(F.last_day("_ingested_at").alias("until")).agg(F.count(F.lit(1)).alias("n")).orderBy("until").collect()  # one row a month
    done = max((int(properties(spark, f"{table}_v{v}")["raw_rows"]) for v in versions(spark, table)), default=0)
    months = list(accumulate(arrived, lambda a, b: Row(until=b.until, n=a.n + b.n)))
    if months and months[-1].n > done:
        # The first delivery of an ID is final, and so is a clean row with a CSAT of its own. All versions
        # share these rows. Only the rows whose CSAT is a median differ, as medians move with every month.
        csat = "Customer_Satisfaction"
        firsts = cleaning.deduplicated(raw, ("_ingested_at",)).withColumn("Loaded_Until", F.last_day("_ingested_at"))
        rated, unrated = firsts.where(F.col(csat).isNotNull()), materialize(firsts.where(F.col(csat).isNull()))
        histogram = materialize(cleaning.value_histogram(rated, csat, ("Agent", "Process", "Loaded_Until")))

        def finished(rows: DataFrame) -> DataFrame:
            return cleaning.finish_clean(cleaning.name_unknown_supervisors(rows, config), config)

        shared = store_part(spark, finished(rated).select(*schema.CLEAN_COLUMNS, "Loaded_Until"), table, ("Loaded_Until",))
        for m in months:
            if m.n > done:
                known = F.col("Loaded_Until") <= F.lit(m.until)
                values = histogram.where(known).groupBy("Agent", "Process", csat).agg(F.sum("_n").alias("_n"))
                filled = cleaning.fill_csat(unrated.where(known), *cleaning.medians_from_csat_histogram(values, config))
                own = store_part(spark, finished(filled).select(*schema.CLEAN_COLUMNS), table)
                publish_parts(spark, {shared: f"Loaded_Until <= DATE'{m.until}'", own: "true"}, schema.CLEAN_COLUMNS, table,
                              {"loaded_until": str(m.until), "raw_rows": str(m.n)})
    return list_versions(spark, table)


def list_versions(spark: SparkSession, table: str) -> DataFrame:
    """One row per version published by ``publish_by_month``, read back from what is stored."""
    current, found = current_version(spark, table), []
    for v in versions(spark, table):
        until = F.to_date(F.lit(properties(spark, f"{table}_v{v}")["loaded_until"]))
        found.append(read_version(spark, table, v).agg(
            F.count(F.lit(1)).alias("Total_Rows"), F.count_if("data_valid").alias("Valid_Rows"), mean_of(F.when(F.col("data_valid"), F.col("Evaluation_Score"))).alias("Avg_QA_Score"),
        ).select(F.lit(v).alias("Version"), until.alias("Loaded_Until"), "Total_Rows", "Valid_Rows", "Avg_QA_Score", F.lit(v == current).alias("Is_Current")))
    if not found:
        return spark.createDataFrame([], "Version int, Loaded_Until date, Total_Rows bigint, Valid_Rows bigint, Avg_QA_Score double, Is_Current boolean")
    return reduce(DataFrame.unionByName, found)


def versioned_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the evaluations of ``data_dir`` month by month, under a name of their own."""
    name = f"{TABLE}_{source_key(spark, table_path(data_dir, 'qa_evaluations'))}"
    return publish_by_month(spark, read_evaluations_table(spark, data_dir, keep_load_columns=True), name)


def sql_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.clean_evaluations(read_evaluations_table(spark, data_dir))
    return publish_evaluations(spark, clean)


def sql_analysis_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean table from ``data_dir``, then run and store the analyses."""
    sql_database_load(spark, data_dir).collect()
    return run_analysis_suite(spark, dataset_path(spark, "sql_analysis_suite"))


DEFAULT_ADHOC_STATEMENT = """
SELECT Team, Year, Month, count(*) AS Evaluations, avg(Evaluation_Score) AS Avg_QA_Score
FROM evaluations WHERE data_valid GROUP BY Team, Year, Month
"""


def adhoc_sql_report(spark: SparkSession, data_dir: str, statement: str = DEFAULT_ADHOC_STATEMENT) -> DataFrame:
    """Publish the clean table of ``data_dir`` as ``evaluations`` and run ``statement`` over it."""
    sql_database_load(spark, data_dir).collect()
    return adhoc_sql(spark, statement)
