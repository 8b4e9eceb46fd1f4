"""The BI measures as a stored cube: dashboards change slicers without reading evaluations.

The cube holds cells of partial sums in two grains. Monthly cells answer whole months, daily
cells the days at the ends of a date range; a filter on the partition columns picks them
before any file is opened. Cells are kept per agent, so distinct agents are exact for every
selection. There are at most as many cells as agents have (team, supervisor, process,
category) combinations a month, however many evaluations lie behind them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.config import DEFAULTS, QualityConfig
from scorewise.operators import bi, cleaning, cube
from scorewise.plans.incremental import source_key
from scorewise.plans.versions import publish_version, read_version
from scorewise.sources.files import spread
from scorewise.sources.tables import read_evaluations_table, table_path

CUBE = "evaluation_cube"


def store_cube(spark: SparkSession, clean: DataFrame, name: str = CUBE) -> int:
    """Build the cube of ``clean`` and put it in place of the earlier one; returns its version."""
    # Most daily cells hold one evaluation and many sums, so the evaluations are dealt out before they become cells.
    clean = spread(clean, "Agent", "Year", "Month", rows_each=100_000)
    days = cube.measure_cells(clean, ["Year", "Month", "Date", *cube.CELL_KEYS])
    months = cube.merge_cells(days, ["Year", "Month", F.lit(None).cast("date").alias("Date"), *cube.CELL_KEYS])
    cells = months.withColumn("Grain", F.lit("month")).unionByName(days.withColumn("Grain", F.lit("day")))
    return publish_version(spark, cells, name, ("Grain", "Year", "Month"))


def read_cells(spark: SparkSession, slicers: bi.Slicers = bi.NO_SLICERS, name: str = CUBE) -> DataFrame:
    """The fewest stored cells that cover the evaluations chosen by ``slicers``."""
    cells = read_version(spark, name)
    first = F.make_date("Year", "Month", F.lit(1))
    lower, upper = (F.to_date(F.lit(d)) for d in (slicers.date_from, slicers.date_to))
    inside = F.lit(True)
    if slicers.date_from is not None:
        inside = inside & (first >= lower)
    if slicers.date_to is not None:
        inside = inside & (F.last_day(first) <= upper)
    dated = slicers.date_from is not None or slicers.date_to is not None
    whole = (F.col("Grain") == "month") & inside
    if not dated:
        return slicers.apply(cells.where(whole))
    touched = F.lit(True)
    if slicers.date_from is not None:
        touched = touched & (F.last_day(first) >= lower)
    if slicers.date_to is not None:
        touched = touched & (first <= upper)
    lists = replace(slicers, date_from=None, date_to=None)
    edges = slicers.apply(cells.where((F.col("Grain") == "day") & touched & ~inside))
    return lists.apply(cells.where(whole)).unionByName(edges)


def measures_from_cube(
    spark: SparkSession, by=("Team",), slicers: bi.Slicers = bi.NO_SLICERS, name: str = CUBE, config: QualityConfig = DEFAULTS
) -> DataFrame:
    """``bi_measures_by_slice`` answered from the stored cube."""
    by = bi._check_grouping(by)
    return bi.with_targets(cube.cell_measures(read_cells(spark, slicers, name), by), by, config)


def bi_cube_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cube of the evaluations in ``data_dir`` and list its totals level by level."""
    name = f"{CUBE}_{source_key(spark, table_path(data_dir, 'qa_evaluations'))}"
    store_cube(spark, cleaning.clean_evaluations(read_evaluations_table(spark, data_dir)), name)
    return cube.cube_levels(read_cells(spark, name=name))
