"""One registry of the aggregate measures that every report shares.

Reports differ in grain, rounding mode and column names, not in what a
measure means. ``summarize`` builds one ``groupBy().agg()`` from named
measures, so all measures of a report come from a single pass with partial
(map-side) aggregation.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewise.functions.numeric import flag_mean_pct, mean_of, round_even

def rows() -> Column:
    return F.count(F.lit(1))


def ids() -> Column:
    return F.count("Evaluation_ID")


def count_if(cond: Column) -> Column:
    return F.count_if(cond)


# --- pandas-style measures: flag means, rounded half to even ---------------

def pandas_style(rounding: Callable[[Column], Column] | None = round_even) -> dict[str, Callable[[], Column]]:
    r = rounding or (lambda c: c)
    return {
        "Evaluations": ids,
        "Avg_QA_Score": lambda: r(mean_of("Evaluation_Score")),
        "Pass_Rate": lambda: r(flag_mean_pct("Pass_Flag")),
        "Critical_Error_Rate": lambda: r(flag_mean_pct("Critical_Error_Flag")),
        "Avg_CSAT": lambda: r(mean_of("Customer_Satisfaction")),
        "Avg_Resolution_Time": lambda: r(mean_of("Resolution_Time_Min")),
        "Avg_Errors": lambda: r(mean_of("Errors")),
        "Total_Errors": lambda: F.sum("Errors").cast("long"),
        "Total_Critical_Errors": lambda: F.sum("Critical_Error_Flag").cast("long"),
    }


PANDAS = pandas_style()
CORE_SIX = ("Evaluations", "Avg_QA_Score", "Pass_Rate", "Critical_Error_Rate", "Avg_CSAT", "Avg_Resolution_Time")


def summarize(df: DataFrame, by, measures: dict[str, Column | Callable[[], Column]]) -> DataFrame:
    """``groupBy(by).agg(...)`` of the named measures; ``by`` may be empty."""
    exprs = [(m() if callable(m) else m).alias(name) for name, m in measures.items()]
    by = list(by) if by else []
    return df.groupBy(*by).agg(*exprs) if by else df.agg(*exprs)


def pick(registry: dict, names, rename: dict | None = None) -> dict:
    """Select measures by name from a registry, optionally renaming outputs."""
    rename = rename or {}
    return {rename.get(n, n): registry[n] for n in names}


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put one-row frames next to each other as one row, without a join.

    Each frame becomes a struct column; the frames are stacked with a union
    and one aggregate keeps the single value of each column. A frame with no
    row contributes nulls. Column names must differ between frames.
    """
    parts = [f.select(F.struct(*[F.col(c) for c in f.columns]).alias(f"_p{i}")) for i, f in enumerate(frames)]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    one = stacked.agg(*[F.first(f"_p{i}", ignorenulls=True).alias(f"_p{i}") for i in range(len(frames))])
    cols = []
    for i, f in enumerate(frames):
        cols += [F.col(f"_p{i}.{c}").alias(c) for c in f.columns]
    return one.select(*cols)
