"""Readers of the input tables, each with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise import schema
from scorewise.config import BUSINESS_COLUMNS
from scorewise.functions.text import null_tokens_to_null
from scorewise.sources import csv_records
from scorewise.sources.files import file_system, path_exists


class MissingInputError(FileNotFoundError):
    """Raised when an input table or file does not exist."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require(spark: SparkSession, path: str, what: str) -> None:
    if not path_exists(spark, path):
        raise MissingInputError(f"{what} not found at {path}")


def map_missing_values(df: DataFrame) -> DataFrame:
    """Missing-value tokens in text cells and NaN in numbers become null."""
    out = {}
    for f in schema.RAW_EVALUATIONS.fields[:12]:
        if f.dataType.typeName() == "string":
            out[f.name] = null_tokens_to_null(f.name)
        elif f.dataType.typeName() == "double":
            out[f.name] = F.when(F.isnan(f.name), F.lit(None).cast("double")).otherwise(F.col(f.name))
    return df.withColumns(out)


def read_raw_evaluations(spark: SparkSession, path: str, keep_load_columns: bool = False) -> DataFrame:
    """Raw evaluation rows from a Parquet export, typed by the declared schema.

    ``path`` is a Parquet file or folder. The twelve business columns and
    ``_row_order`` (delivery order) are returned; ``keep_load_columns`` also keeps
    ``_source_file`` and ``_ingested_at``.
    """
    require(spark, path, "raw evaluations")
    df = spark.read.schema(schema.RAW_EVALUATIONS).parquet(path)
    df = map_missing_values(df)
    cols = list(BUSINESS_COLUMNS) + ["_row_order"]
    if keep_load_columns:
        cols += ["_source_file", "_ingested_at"]
    return df.select(*cols)


def read_csv_exports(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV export files at ``path``, damaged ones included.

    Each file starts with a header line. Returns the twelve business columns, ``_row_order``
    (delivery order: by file name, then position), ``_source_file``, ``Record`` (position in the
    file, from 1), ``Reject_Reason`` and ``Text`` (as delivered). A damaged record has a reason, and nulls in the business columns.
    ``_source_file`` is the name of the file, or of a folder ``_source_file=...`` around it.
    """
    require(spark, path, "raw evaluation CSV")
    fs, hpath = file_system(spark, path)
    if not fs.listFiles(hpath, True).hasNext():
        raise MissingInputError(f"no CSV file in {path}")
    records = csv_records.read_records(spark, path)
    parsed = csv_records.parse_records(records.where("record > 0"), schema.RAW_CSV)
    folder = F.regexp_extract("file", "_source_file=([^/]+)/[^/]+$", 1)
    name = F.when(folder != "", folder).otherwise(F.regexp_extract("file", "[^/]+$", 0))
    df = parsed.select(
        "row.*", ((F.col("nth_file") * F.lit(1 << 40)) + F.col("record")).alias("_row_order"), F.url_decode(name).alias("_source_file"),
        F.col("record").alias("Record"), F.col("reject_reason").alias("Reject_Reason"), F.col("text").alias("Text"))
    return map_missing_values(df)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw evaluation rows of the intact records in the CSV export files at ``path``."""
    return read_csv_exports(spark, path).where("Reject_Reason is null").select(*BUSINESS_COLUMNS, "_row_order")


def read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "qa_agents")
    require(spark, path, "agent roster")
    return spark.read.schema(schema.ROSTER).parquet(path)


def read_kpi_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "kpi_targets")
    require(spark, path, "KPI targets")
    return spark.read.schema(schema.KPI_TARGETS).parquet(path)


def read_evaluations_table(spark: SparkSession, data_dir: str, keep_load_columns: bool = False) -> DataFrame:
    """Raw rows of the ``qa_evaluations`` table under ``data_dir``."""
    return read_raw_evaluations(spark, table_path(data_dir, "qa_evaluations"), keep_load_columns)
