"""Correlations between the quality measures.

All pairs come from one aggregate, so the matrix costs one scan. Spark adds up the measures
and their products exactly, so r is the same to the last bit however rows are split.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from itertools import combinations_with_replacement
from operator import and_, mul, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewise.config import DEFAULTS, QualityConfig
from scorewise.functions.numeric import band, exact_parts, parts_fraction, round_even

VARIABLES = ("Evaluation_Score", "Customer_Satisfaction", "Resolution_Time_Min", "Errors", "Critical_Error_Flag")

# Business pairs: label, first variable, second variable.
RELATIONSHIPS = (
    ("QA Score vs CSAT", "Evaluation_Score", "Customer_Satisfaction"),
    ("QA Score vs Resolution Time", "Evaluation_Score", "Resolution_Time_Min"),
    ("Errors vs CSAT", "Errors", "Customer_Satisfaction"),
    ("Critical Errors vs QA Score", "Critical_Error_Flag", "Evaluation_Score"),
)


def exact_moments(rows: DataFrame, columns: list[Column]) -> tuple[int, list[Fraction | None], dict[tuple[int, int], Fraction | None], list[bool]]:
    """Number of rows, sums of ``columns``, sums of their products by pair, and whether each column varies.

    No value may be null; a sum with an infinite value or NaN is None. Numbers below 10,000 with up to
    three decimals are added up as whole thousandths, in one narrow pass. Only if there are others does a
    second pass add those up, in aggregates small enough for Spark to compile.
    """
    which, pairs = range(len(columns)), list(combinations_with_replacement(range(len(columns)), 2))
    split = rows.select(*(c.alias(f"c{i}") for i, c in enumerate(columns)), *(
        F.when((F.abs(c) < 1e4) & (F.rint(c * 1000.0) / 1000.0 == c), F.rint(c * 1000.0).cast("long")).alias(f"w{i}") for i, c in enumerate(columns)))
    others = reduce(or_, (F.col(f"w{i}").isNull() for i in which))
    product = {(i, j): F.col(f"w{i}") * F.col(f"w{j}") for i, j in pairs}  # up to 10 ** 14, so its sum is kept in two halves
    sums = split.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(others).alias("others"),
        *((F.min(f"c{i}") < F.max(f"c{i}")).alias(f"varies{i}") for i in which), *(F.sum(f"w{i}").alias(f"s{i}") for i in which),
        *(F.sum(F.shiftright(p, 24)).alias(f"high{i}_{j}") for (i, j), p in product.items()),
        *(F.sum(p.bitwiseAND(F.lit((1 << 24) - 1))).alias(f"low{i}_{j}") for (i, j), p in product.items())).first()
    total = {(i,): Fraction(sums[f"s{i}"] or 0, 1000) for i in which}
    total |= {(i, j): Fraction(((sums[f"high{i}_{j}"] or 0) << 24) + (sums[f"low{i}_{j}"] or 0), 10**6) for i, j in pairs}
    if sums.others:
        value = {k: F.when(reduce(or_, (F.col(f"w{i}").isNull() for i in k)), reduce(mul, (F.col(f"c{i}") for i in k))) for k in total}
        for some in (list(total)[k:k + 10] for k in range(0, len(total), 10)):
            parts = split.where(others).agg(*(exact_parts(value[k]).alias(str(k)) for k in some)).first()
            for k, part in zip(some, map(parts_fraction, parts)):
                total[k] = None if part is None else total[k] + part
    return sums.n, [total[i,] for i in which], {k: total[k] for k in pairs}, [bool(sums[f"varies{i}"]) for i in which]


def correlations(valid: DataFrame) -> dict[tuple[str, str], float | None]:
    """Pearson r of every pair of variables, over the rows that have them all.

    Null where a variable is constant or holds an infinite value, and for fewer than 2 rows.
    """
    columns = [F.col(v).cast("double") for v in VARIABLES]
    n, total, products, varies = exact_moments(valid.where(reduce(and_, (c.isNotNull() for c in columns))), columns)
    spread = {}
    for (i, j), product in products.items():
        known = varies[i] and varies[j] and None not in (product, total[i], total[j])
        spread[i, j] = float(product - total[i] * total[j] / n) if known else 0.0
    found = {}
    for i, j in products:
        size = math.sqrt(max(spread[i, i], 0.0)) * math.sqrt(max(spread[j, j], 0.0))
        r = (1.0 if i == j else max(-1.0, min(1.0, spread[i, j] / size))) if size > 0 else None
        found[VARIABLES[i], VARIABLES[j]] = found[VARIABLES[j], VARIABLES[i]] = r
    return found


def correlation_matrix(valid: DataFrame) -> DataFrame:
    r = correlations(valid)
    rows = [(v, *(r[v, w] for w in VARIABLES)) for v in VARIABLES]
    return valid.sparkSession.createDataFrame(rows, "Variable string, " + ", ".join(f"{v} double" for v in VARIABLES))


def correlation_analysis(valid: DataFrame, config: QualityConfig = DEFAULTS) -> DataFrame:
    found = correlations(valid)
    t = valid.sparkSession.createDataFrame([(label, found[a, b]) for label, a, b in RELATIONSHIPS], "Relationship string, _r double")
    r = F.col("_r")
    strength = band(F.abs(r), config.correlation_bounds, "Negligible")
    direction = F.when(r > 0, F.lit("Positive")).when(r < 0, F.lit("Negative")).otherwise(F.lit("None"))
    r_text = F.when(r.isNull(), F.lit("nan")).otherwise(F.format_string("%.4f", r))
    t = t.select(
        "Relationship",
        round_even(r, 4).alias("Pearson_r"),
        F.coalesce(strength, F.lit("Negligible")).alias("Strength"),
        direction.alias("Direction"),
        "_r",
        r_text.alias("_r_text"),
    )
    interp = F.concat(F.col("Strength"), F.lit(" "), F.lower("Direction"), F.lit(" correlation (r = "), F.col("_r_text"), F.lit(")"))
    return t.select("Relationship", "Pearson_r", "Strength", "Direction", interp.alias("Interpretation"))
