"""Intake of CSV exports: intact records become raw rows, damaged ones wait in a table of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.config import BUSINESS_COLUMNS
from scorewise.sources.store import dataset_path, materialize, write_dataset
from scorewise.sources.tables import read_csv_exports


def load_csv_exports(spark: SparkSession, path: str, out_root: str | None = None) -> DataFrame:
    """Store the records of the CSV files at ``path``; list them all, damaged ones with the reason.

    Intact records replace the dataset ``raw_evaluations``, damaged ones with their original
    text ``rejected_records``. Fails if there is no file.
    """
    damaged_text = F.when(F.col("Reject_Reason").isNotNull(), F.col("Text"))
    records = materialize(read_csv_exports(spark, path).withColumn("Text", damaged_text))
    place = ["_source_file", "Record"]
    intact, damaged = (dataset_path(spark, name, out_root) for name in ("raw_evaluations", "rejected_records"))
    write_dataset(records.where("Reject_Reason is null").select(*BUSINESS_COLUMNS, "_row_order", *place), intact)
    write_dataset(records.where("Reject_Reason is not null").select(*place, "Reject_Reason", "Text"), damaged)
    stored = spark.read.parquet(intact).unionByName(spark.read.parquet(damaged), allowMissingColumns=True)
    return stored.select(*place, "Reject_Reason", *BUSINESS_COLUMNS)
