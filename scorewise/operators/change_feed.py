"""What changed in the clean table between two loads.

A clean row depends on its own delivered values, except for a missing CSAT, which takes a
median over everything delivered so far. So only three kinds of evaluations can differ:
new ones, those whose first delivery is another row now, and those without a CSAT of their
own. Only these are cleaned, once as of each load, and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise import schema
from scorewise.config import DEFAULTS, QualityConfig
from scorewise.operators import cleaning
from scorewise.sources.store import materialize

#: Numbers closer than this are the same value.
TOLERANCE = 1e-9


def _first_deliveries(raw: DataFrame, old: Column, new: Column) -> DataFrame:
    """Rows that are the first delivery of their ID as of a load: ``_in_old``, ``_in_new`` say of which."""
    order = Window.partitionBy("Evaluation_ID").orderBy("_row_order")
    known = (F.col("_ingested_at") < old).cast("int")
    rows = raw.where(F.col("_ingested_at") < new).select(
        *cleaning.RAW_COLUMNS, (F.row_number().over(order) == 1).alias("_in_new"), known.alias("_known"),
        F.sum(known).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_nth_known"))
    rows = rows.withColumn("_in_old", (F.col("_known") == 1) & (F.col("_nth_known") == 1)).where("_in_old or _in_new")
    return materialize(cleaning.parse_evaluation_dates(rows.drop("_known", "_nth_known")))


def _differs(name: str, kind: str) -> Column:
    now, before = F.col(f"now.{name}"), F.col(f"before.{name}")
    same = now.eqNullSafe(before)
    return ~(same | F.coalesce(F.abs(now - before) < TOLERANCE, F.lit(False))) if kind == "double" else ~same


def evaluation_change_feed(raw: DataFrame, old: str, new: str, config: QualityConfig = DEFAULTS) -> DataFrame:
    """Clean rows that are new or different at the moment ``new``, compared with the moment ``old``.

    ``raw`` must carry ``_ingested_at``; a load at a moment holds the rows that arrived before it. ``Change`` is ``Insert`` or
    ``Update``, and ``Changed_Columns`` names what an update changed. Putting these rows in the
    place of those with the same ID turns the old clean table into the new one; a null ID counts as an ID.
    """
    moment = lambda text: F.lit(text).cast(raw.schema["_ingested_at"].dataType)
    firsts = _first_deliveries(raw, moment(old), moment(new))
    can_differ = firsts.where("not (_in_old and _in_new) or Customer_Satisfaction is null")

    def clean(side: str) -> DataFrame:
        medians = cleaning.csat_fill_values(firsts.where(side), config)
        filled = cleaning.fill_csat(can_differ.where(side), *medians).withColumn("Supervisor", F.coalesce("Supervisor", F.lit(config.unknown_supervisor)))
        return cleaning.finish_clean(filled, config).select(*schema.CLEAN_COLUMNS)

    now, before = clean("_in_new").alias("now"), clean("_in_old").withColumn("_stored", F.lit(True)).alias("before")
    joined = now.join(before, F.col("now.Evaluation_ID").eqNullSafe(F.col("before.Evaluation_ID")), "left")
    others = [f for f in schema.CLEAN_EVALUATIONS if f.name != "Evaluation_ID"]
    changed = F.array_compact(F.array(*(F.when(_differs(f.name, f.dataType.typeName()), F.lit(f.name)) for f in others)))
    known = F.col("before._stored").isNotNull()
    return joined.select(
        F.col("now.Evaluation_ID"), F.when(known, "Update").otherwise("Insert").alias("Change"),
        F.when(known, changed).otherwise(F.array().cast("array<string>")).alias("Changed_Columns"), *(F.col(f"now.{f.name}") for f in others),
    ).where("Change = 'Insert' or size(Changed_Columns) > 0")
