"""Agents who repeat critical errors, escalated from the evaluation stream.

Each micro-batch stores its first deliveries, then how many critical errors they add per
agent and day. Only agents with new critical errors are looked at again: a late row counts
on its own day, and can add or raise escalations of that day and of later ones. Counts only
ever grow, so of several revisions of one escalation the highest count is the latest.

``firsts/``             first deliveries
``errors/batch=N``      critical errors per agent and day that batch N added
``escalations/batch=N`` escalations of the agents that batch N touched

Everything is named by batch id, so a batch that is replayed after a stop overwrites its
own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise.functions.dates import parse_iso_date
from scorewise.functions.text import normalize_label
from scorewise.plans.incremental import source_key
from scorewise.sources.store import dataset_path
from scorewise.sources.tables import path_exists
from scorewise.streaming.ingest import landing_pattern, read_evaluation_stream, store_first_deliveries

ERRORS = "Agent string, Date date, n bigint"
ESCALATIONS = "Agent string, Date date, Critical_Errors bigint, First_Date date"


def critical_errors(firsts: DataFrame) -> DataFrame:
    """Critical errors per agent and day among deduplicated raw rows, whatever else is wrong with a row."""
    rows = firsts.where("Agent is not null").select(
        normalize_label("Agent").alias("Agent"), parse_iso_date("Date").alias("Date"), normalize_label("Critical_Error").alias("critical"))
    return rows.where("critical = 'Yes' and Date is not null").groupBy("Agent", "Date").agg(F.count(F.lit(1)).alias("n"))


def escalate(errors: DataFrame, least: int, days: int) -> DataFrame:
    """Days on which an agent has a critical error and at least ``least`` in the ``days`` days that end then."""
    per_day = errors.groupBy("Agent", "Date").agg(F.sum("n").alias("n"))
    recent = Window.partitionBy("Agent").orderBy(F.unix_date("Date")).rangeBetween(1 - days, 0)  # one row a day
    return per_day.select("Agent", "Date", F.sum("n").over(recent).alias("Critical_Errors"), F.min("Date").over(recent).alias("First_Date")) \
        .where(F.col("Critical_Errors") >= least)


def update_escalations(batch: DataFrame, batch_id: int, root: str, least: int = 3, days: int = 30) -> None:
    """Store what a micro-batch adds, and the escalations of the agents it concerns."""
    spark = batch.sparkSession
    critical_errors(store_first_deliveries(batch, batch_id, f"{root}/firsts")).write.mode("overwrite").parquet(f"{root}/errors/batch={batch_id}")
    stored = spark.read.schema(f"{ERRORS}, batch bigint").parquet(f"{root}/errors").where(F.col("batch") <= batch_id)
    touched = stored.where(F.col("batch") == batch_id).select("Agent").distinct()
    escalate(stored.join(touched, "Agent", "left_semi"), least, days).write.mode("overwrite").parquet(f"{root}/escalations/batch={batch_id}")


def current_escalations(spark: SparkSession, root: str) -> DataFrame:
    """The latest revision of every escalation."""
    if not path_exists(spark, f"{root}/escalations"):
        return spark.createDataFrame([], ESCALATIONS)
    revisions = spark.read.schema(ESCALATIONS).parquet(f"{root}/escalations")
    return revisions.groupBy("Agent", "Date").agg(F.max("Critical_Errors").alias("Critical_Errors"), F.min("First_Date").alias("First_Date"))


def run_escalations(
    spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None, least: int = 3, days: int = 30
) -> DataFrame:
    """Process everything available from ``source``; return the current escalations.

    ``root`` belongs to one choice of ``least`` and ``days``.
    """
    query = (
        read_evaluation_stream(spark, source, files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: update_escalations(batch, batch_id, root, least, days))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_escalations(spark, root)


def stream_critical_escalations(spark: SparkSession, data_dir: str, least: int = 3, days: int = 30) -> DataFrame:
    """Escalations from the export files of ``data_dir``, continued from the last call."""
    source = landing_pattern(data_dir)
    root = dataset_path(spark, f"stream_critical_escalations/{source_key(spark, source)}-{least}-{days}")
    return run_escalations(spark, source, root, least=least, days=days)
