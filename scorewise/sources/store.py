"""Stored datasets: where job outputs go, and how they are written and read.

Outputs live under one root folder on shared storage. It is taken, in order,
from the session setting ``scorewise.output.dir``, or a folder beside the
session's checkpoint directory (``spark.checkpoint.dir``), or the SQL
warehouse. A job never invents a machine-local folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise import schema
from scorewise.sources.scratch import Scratch
from scorewise.sources.tables import path_exists, require

OUTPUT_DIR_CONF = "scorewise.output.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when unset."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf or None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers and cut its lineage.

    The rows are written as a Parquet table on shared storage and read back: a lost
    executor re-reads files instead of redoing the shuffles above, and later readers get
    column pruning and filter pushdown. The table goes when the Python process exits.
    """
    return Scratch(df.sparkSession).keep(df, "table")


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    ck = checkpoint_dir(spark)
    if ck:
        return ck.rstrip("/") + "/scorewise-outputs"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/scorewise-outputs"


def dataset_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or output_root(spark)).rstrip('/')}/{name}"


def write_dataset(df: DataFrame, path: str, partition_by: tuple = ()) -> None:
    """Replace the Parquet dataset at ``path`` with ``df``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": "\"",
    "multiLine": "true",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
}


#: A CSV file whose fields may hold line breaks is read by one task, so no file may grow with the table.
_ROWS_A_CSV_FILE = 500_000

#: What the reader makes of an empty text (``""``); a null has no quotes.
_EMPTY_TEXT = "\x01empty\x01"


def write_clean_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store the clean table (invalid rows included), replacing an earlier copy.

    ``fmt`` is ``parquet`` (the default) or ``csv`` (header line, text kept
    exactly, empty text distinct from null).
    """
    out = df.select(*schema.CLEAN_COLUMNS)
    if fmt == "csv":
        out.write.mode("overwrite").options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_A_CSV_FILE).csv(path)
    else:
        write_dataset(out, path)


def reload_clean_table(spark: SparkSession, path: str, valid_only: bool = False, fmt: str = "parquet") -> DataFrame:
    """Read a stored clean table back with its declared types.

    Fails with a clear error if the table is missing. ``valid_only`` keeps the
    rows flagged valid; with Parquet the filter is pushed into the scan.
    """
    require(spark, path, "stored clean table")
    reader = spark.read.schema(schema.CLEAN_EVALUATIONS)
    if fmt == "csv":
        df = reader.options(**_CSV_OPTIONS, emptyValue=_EMPTY_TEXT).csv(path)
        df = df.replace(_EMPTY_TEXT, "", [f.name for f in schema.CLEAN_EVALUATIONS if f.dataType.typeName() == "string"])
    else:
        df = reader.parquet(path)
    if valid_only:
        df = df.where(F.col("data_valid"))
    return df.select(*schema.CLEAN_COLUMNS)


def output_counts(spark: SparkSession, written: list[tuple[str, str]]) -> DataFrame:
    """One row per written dataset: its name and its stored row count.

    Counts are read back from the stored files, so they describe what a
    reader will see, and each count is one small scan job.
    """
    rows = []
    for name, path in written:
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "Output string, Rows bigint")
