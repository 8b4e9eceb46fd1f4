"""Daily KPIs kept current from the evaluation stream.

Each micro-batch first stores its first deliveries. A row that carries its
own CSAT is final once delivered: its validity and labels depend on it
alone, so its contribution to its day is added once, as exact partial sums
(decimal sums and counts). A row without CSAT takes a median over all rows
delivered so far, so those rows (a small share) are kept aside and their
contribution is recomputed in every batch from the summed value counts.
Each batch adds its sums and value counts to the totals of the one before, so its cost
depends on the number of days and agents, not of batches.
Late rows land in the partial sums of their own Date, so old days are
revised. Each batch writes only paths named by its batch id, so a replayed
batch overwrites its own output and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.config import DEFAULTS, QualityConfig
from scorewise.functions.numeric import PARTS_TYPE, exact_parts, merge_parts, parts_mean, round_even
from scorewise.operators import cleaning
from scorewise.plans.incremental import HIST_SCHEMA, _finish
from scorewise.sources.tables import path_exists
from scorewise.streaming.ingest import FIRST_DELIVERY_SCHEMA, landing_pattern, read_evaluation_stream, store_first_deliveries

PARTIALS_SCHEMA = (
    f"Date date, ids bigint, p_sum bigint, p_n bigint, k_sum bigint, k_n bigint, "
    f"score {PARTS_TYPE}, csat {PARTS_TYPE}, minutes {PARTS_TYPE}"
)
PARTIALS = ("Date", "ids", "p_sum", "p_n", "k_sum", "k_n", "score", "csat", "minutes")


def day_partials(valid: DataFrame) -> DataFrame:
    """Mergeable per-day sums and counts of the core measures."""
    return valid.groupBy("Date").agg(
        F.count("Evaluation_ID").alias("ids"),
        F.sum("Pass_Flag").cast("long").alias("p_sum"), F.count("Pass_Flag").alias("p_n"),
        F.sum("Critical_Error_Flag").cast("long").alias("k_sum"), F.count("Critical_Error_Flag").alias("k_n"),
        exact_parts("Evaluation_Score").alias("score"), exact_parts("Customer_Satisfaction").alias("csat"),
        exact_parts("Resolution_Time_Min").alias("minutes"),
    ).select(*PARTIALS)


def merge_days(partials: DataFrame) -> DataFrame:
    """One row per day out of several partial ones."""
    counts = [F.sum(c).cast("long").alias(c) for c in ("ids", "p_sum", "p_n", "k_sum", "k_n")]
    return partials.groupBy("Date").agg(*counts, *(merge_parts(c).alias(c) for c in ("score", "csat", "minutes"))).select(*PARTIALS)


def finish_days(partials: DataFrame) -> DataFrame:
    """Combine partial sums into the daily trend columns."""
    def mean(parts: str) -> Column:
        return round_even(parts_mean(merge_parts(parts)))

    def pct(s: str, n: str) -> Column:
        return round_even(F.try_divide(F.sum(s).cast("double"), F.sum(n)) * 100.0)

    return partials.groupBy("Date").agg(
        F.sum("ids").cast("long").alias("Evaluations"),
        mean("score").alias("Avg_QA_Score"),
        pct("p_sum", "p_n").alias("Pass_Rate"),
        pct("k_sum", "k_n").alias("Critical_Error_Rate"),
        mean("csat").alias("Avg_CSAT"),
        mean("minutes").alias("Avg_Resolution_Time"),
    )


class DailyKpiUpdater:
    """The ``foreachBatch`` body: updates the day store under ``root``."""

    def __init__(self, root: str, config: QualityConfig = DEFAULTS):
        self.root = root.rstrip("/")
        self.config = config

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        r, cfg = self.root, self.config
        firsts = store_first_deliveries(batch, batch_id, f"{r}/firsts")

        own = firsts.where(F.col("Customer_Satisfaction").isNotNull())
        counts = cleaning.value_histogram(own, "Customer_Satisfaction", ("Agent", "Process"))
        days = day_partials(cleaning.valid_evaluations(_finish(own, cfg)))
        if batch_id > 0:
            counts = counts.unionByName(spark.read.schema(HIST_SCHEMA).parquet(f"{r}/hist/batch={batch_id - 1}"))
            counts = counts.groupBy("Agent", "Process", "Customer_Satisfaction").agg(F.sum("_n").alias("_n"))
            days = merge_days(days.unionByName(spark.read.schema(PARTIALS_SCHEMA).parquet(f"{r}/fixed/batch={batch_id - 1}")))
        counts.write.mode("overwrite").parquet(f"{r}/hist/batch={batch_id}")
        days.write.mode("overwrite").parquet(f"{r}/fixed/batch={batch_id}")
        firsts.where(F.col("Customer_Satisfaction").isNull()).write.mode("overwrite").parquet(
            f"{r}/pending/batch={batch_id}"
        )

        fixed = spark.read.schema(PARTIALS_SCHEMA).parquet(f"{r}/fixed/batch={batch_id}")
        parts = day_partials(self._filled(spark, batch_id)).unionByName(fixed)
        finish_days(parts).write.mode("overwrite").parquet(f"{r}/daily/batch={batch_id}")

    def _filled(self, spark: SparkSession, batch_id: int) -> DataFrame:
        r = self.root
        counts = spark.read.schema(HIST_SCHEMA).parquet(f"{r}/hist/batch={batch_id}")
        group, overall = cleaning.medians_from_csat_histogram(counts, self.config)
        pending = spark.read.schema(FIRST_DELIVERY_SCHEMA).parquet(f"{r}/pending")
        filled = cleaning.fill_csat(pending, group, overall).select(*cleaning.RAW_COLUMNS)
        return cleaning.valid_evaluations(_finish(filled, self.config))


DAILY_SCHEMA = (
    "Date date, Evaluations bigint, Avg_QA_Score double, Pass_Rate double, Critical_Error_Rate double, "
    "Avg_CSAT double, Avg_Resolution_Time double"
)


def latest_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily table written by the latest completed batch."""
    base = f"{root.rstrip('/')}/daily"
    if not path_exists(spark, base):
        return spark.createDataFrame([], DAILY_SCHEMA)
    batches = spark.read.parquet(base).select("batch").distinct().agg(F.max("batch")).first()[0]
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{base}/batch={batches}")


def run_daily_kpis(
    spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None, config: QualityConfig = DEFAULTS
) -> DataFrame:
    """Process everything available from ``source``; return the current daily table."""
    stream = read_evaluation_stream(spark, source, files_per_trigger)
    q = (
        stream.writeStream.foreachBatch(DailyKpiUpdater(root, config))
        .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return latest_daily(spark, root)


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    from scorewise.plans.incremental import source_key
    from scorewise.sources.store import dataset_path

    source = landing_pattern(data_dir)
    root = dataset_path(spark, f"stream_daily_kpis/{source_key(spark, source)}")
    return run_daily_kpis(spark, source, root)
