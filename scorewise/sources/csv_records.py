"""Records of CSV files whose quoted fields may hold commas, quotes and line breaks.

A line break ends a record only where the number of quotes before it is even. Files are
read in splits, line by line, so a task knows the quotes of its own split alone. A first pass
counts the quotes of each split, and its record starts for both cases, an even and an odd number
of quotes before it. Adding up the splits of a file in order tells which case holds, and with it
the number of every record. A second pass puts the lines together where they are read, so the
text is never shuffled. Only records that cross a split are put together from pieces, so one
large file is read by as many tasks as it has splits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.window import Window

from scorewise.sources.scratch import Scratch


def _runs(batch: pa.RecordBatch, *keys: str) -> Iterator[pa.RecordBatch]:
    """Slices of consecutive rows that agree in ``keys``."""
    n, new = batch.num_rows, np.zeros(max(batch.num_rows - 1, 0), bool)
    for k in keys:
        c = batch.column(k)
        new |= pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(new) + 1).tolist(), n]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _count_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quotes and record starts of each split, from the lines in order."""
    split, counts = None, [0, 0, 0]

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({k: [v] for k, v in zip(("file", "block", "quotes", "even_starts", "odd_starts"), (*split, *counts))})

    for batch in batches:
        for run in _runs(batch, "file", "block"):
            at = run.column("file")[0].as_py(), run.column("block")[0].as_py()
            if at != split:
                if split:
                    yield row()
                split, counts = at, [0, 0, 0]
            quotes, filled = run.column("quotes").to_numpy(), run.column("filled").to_numpy(zero_copy_only=False)
            odd = (counts[0] + np.cumsum(quotes) - quotes) % 2 == 1
            counts = [counts[0] + int(quotes.sum()), counts[1] + int((filled & ~odd).sum()), counts[2] + int((filled & odd).sum())]
    if split:
        yield row()


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each split, numbered from 0; one that crosses an end of the split isn't ``whole``."""
    split, inside, cut, nth, held = -1, 0, False, 0, []

    def rows(text: pa.Array, whole: np.ndarray) -> pa.RecordBatch:
        n = len(text)
        return pa.RecordBatch.from_arrays([pa.array(np.full(n, split)), pa.array(nth + np.arange(n)), text, pa.array(whole)], ["split", "nth", "text", "whole"])

    def joined(lines: pa.Array, ends: np.ndarray) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), lines), "\n")

    def rest() -> Iterator[pa.RecordBatch]:
        if held:
            lines = pa.concat_arrays(held)
            yield rows(joined(lines, np.array([len(lines)])), np.array([False]))

    for batch in batches:
        for run in _runs(batch, "split"):
            if run.column("split")[0].as_py() != split:
                yield from rest()
                split, inside, nth, held = run.column("split")[0].as_py(), run.column("inside")[0].as_py(), 0, []
                if split == 0:  # a split that the first pass didn't see
                    raise RuntimeError("the CSV files, or their splits, changed while they were read; read them again")
                cut = inside == 1
            lines = run.column("value")
            quotes = pc.count_substring(lines, '"').to_numpy()
            after = (inside + np.cumsum(quotes)) % 2
            blank = pc.is_in(lines, pa.array(["", "\r"])).to_numpy(zero_copy_only=False) & ((after - quotes) % 2 == 0)
            inside, lines = int(after[-1]), lines.filter(pa.array(~blank))
            ends = np.flatnonzero(after[~blank] == 0) + 1 + sum(map(len, held))
            held = [*held, lines] if len(lines) else held
            if len(ends):
                lines, whole = pa.concat_arrays(held), np.ones(len(ends), bool)
                whole[0], cut = not cut, False
                yield rows(joined(lines, ends), whole)
                nth, held = nth + len(ends), [lines[int(ends[-1]):]] if len(lines) > ends[-1] else []
    yield from rest()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of the UTF-8 CSV files at ``path``, headers included.

    Returns ``file``, ``nth_file`` (from 1, by name, among files with records), ``record`` (position in the
    file; the header is 0) and ``text``. Lines may end in ``\\n`` or ``\\r\\n``. Blank lines between records are skipped.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    counted = lines.select("file", "block", quotes.cast("long").alias("quotes"), (~F.col("value").isin("", "\r")).alias("filled")).mapInArrow(
        _count_splits, "file string, block bigint, quotes bigint, even_starts bigint, odd_starts bigint")

    # One row per split: the quotes and records before it.
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = counted.withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    splits = splits.withColumn("starts", F.when(F.col("inside") == 0, F.col("even_starts")).otherwise(F.col("odd_starts")))
    splits = splits.withColumn("first", F.coalesce(F.sum("starts").over(before), F.lit(0)) - F.col("inside"))
    splits = splits.withColumn("filled", F.max(F.col("starts") > 0).over(Window.partitionBy("file")))
    by_name = [F.desc("filled"), F.col("file")]
    splits = Scratch(spark).keep(splits.select(
        "file", "block", "inside", "first", ((F.col("inside") == 1) | ((F.col("inside") + F.col("quotes")) % 2 == 1)).alias("crossed"),
        F.dense_rank().over(Window.orderBy(*by_name)).cast("long").alias("nth_file"), F.row_number().over(Window.orderBy(*by_name, "block")).cast("long").alias("split")), "splits")

    def pieces(of: DataFrame, how: str) -> DataFrame:
        placed = lines.join(F.broadcast(of.select("file", "block", "split", "inside")), ["file", "block"], how).select("value", F.coalesce("split", F.lit(0)).alias("split"), "inside")
        found = placed.mapInArrow(_join_lines, "split bigint, nth bigint, text string, whole boolean")
        return found.join(F.broadcast(of), "split").select("file", "nth_file", (F.col("first") + F.col("nth")).alias("record"), "block", "text", "whole")

    records, crossed = pieces(splits, "left").where("whole").drop("block", "whole"), splits.where("crossed")
    if not crossed.isEmpty():
        parts = F.transform(F.sort_array(F.collect_list(F.struct("block", "text"))), lambda x: x["text"])
        crossing = pieces(crossed, "inner").where("not whole").groupBy("file", "nth_file", "record").agg(F.array_join(parts, "\n").alias("text"))
        records = records.unionByName(crossing)
    return records.withColumn("text", F.regexp_replace("text", "\r$", "")).where("text <> ''")


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Fields of ``records`` by ``schema`` in a column ``row``, and why a record was rejected.

    ``reject_reason`` is ``Missing field``, ``Extra field`` or ``Wrong type``; ``row`` is null then. Otherwise it
    is null. Empty fields are null; the header line must be taken out before.
    """
    damaged = "_damaged"
    full = StructType([*schema.fields, StructField(damaged, StringType())])
    options = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": damaged, "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}
    outside = F.regexp_replace("text", '"[^"]*"', "")
    fields = F.length(outside) - F.length(F.replace(outside, F.lit(","))) + 1
    parsed = records.withColumn("parsed", F.from_csv("text", full.simpleString(), options))
    reason = F.when(fields < len(schema), "Missing field").when(fields > len(schema), "Extra field").when(F.col(f"parsed.{damaged}").isNotNull(), "Wrong type")
    row = F.struct(*(F.col(f"parsed.{f.name}").alias(f.name) for f in schema.fields))
    return parsed.withColumn("reject_reason", reason).withColumn("row", F.when(F.col("reject_reason").isNull(), row)).drop("parsed")
