"""Streaming ingest of evaluation exports, keeping the first delivery per ID.

Rows stream from a landing location in delivery order. Each micro-batch keeps the row
with the smallest ``_row_order`` per Evaluation_ID, leaves out the IDs that earlier
batches stored, and writes the rest to a folder named by its batch id. So a repeat is
dropped however late it arrives, and a batch that is replayed after a stop overwrites
its own rows: none is lost and none counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewise import schema
from scorewise.operators.cleaning import RAW_COLUMNS, dedup_evaluations
from scorewise.sources.known_ids import add_ids, without_known_ids
from scorewise.sources.tables import map_missing_values, path_exists

FIRST_DELIVERY_SCHEMA = (
    "Evaluation_ID bigint, Date string, Agent string, Team string, Supervisor string, Process string, "
    "Evaluation_Score double, Errors bigint, Critical_Error string, Customer_Satisfaction double, "
    "Resolution_Time_Min double, Status string, _row_order bigint"
)


def landing_pattern(data_dir: str) -> str:
    """Every export file in ``data_dir`` whose name starts with ``qa_evaluations``."""
    return f"{data_dir.rstrip('/')}/qa_evaluations*.parquet"


def read_evaluation_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows as a stream, typed by the declared schema, tokens mapped to null."""
    reader = spark.readStream.schema(schema.RAW_EVALUATIONS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return map_missing_values(reader.parquet(source)).select(*RAW_COLUMNS)


def stored_deliveries(spark: SparkSession, sink: str) -> DataFrame:
    """First deliveries stored so far, with the ``batch`` that brought them."""
    columns = f"{FIRST_DELIVERY_SCHEMA}, batch bigint"
    return spark.read.schema(columns).parquet(sink) if path_exists(spark, sink) else spark.createDataFrame([], columns)


def store_first_deliveries(batch: DataFrame, batch_id: int, sink: str) -> DataFrame:
    """Store what a micro-batch delivers for the first time, and return it; all null IDs count as one.

    An index of the stored IDs lies beside ``sink``.
    """
    spark = batch.sparkSession
    firsts = dedup_evaluations(batch)
    index = f"{sink.rstrip('/')}-ids"
    path = f"{sink}/batch={batch_id}"
    without_known_ids(firsts, batch, batch_id, index).write.mode("overwrite").parquet(path)
    stored = spark.read.schema(FIRST_DELIVERY_SCHEMA).parquet(path)
    add_ids(stored, batch_id, index)
    return stored


def run_ingest(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Process everything available, then return the sink's first deliveries."""
    q = (
        read_evaluation_stream(spark, source, files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: store_first_deliveries(batch, batch_id, sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return stored_deliveries(spark, sink).drop("batch")


def stream_evaluation_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    from scorewise.plans.incremental import source_key
    from scorewise.sources.store import dataset_path

    source = landing_pattern(data_dir)
    root = dataset_path(spark, f"stream_evaluation_ingest/{source_key(spark, source)}")
    return run_ingest(spark, source, f"{root}/sink", f"{root}/checkpoint")
