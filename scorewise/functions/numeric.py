"""Numeric expressions whose result does not depend on partitioning.

Sums are kept as whole numbers and decimals, so the total is exact whatever order the
partial sums arrive in; a mean divides once, in double precision. Two runs over
differently split files give bit-identical means. The partial sums can be stored and
merged later (``exact_parts``, ``merge_parts``).
Rounding goes through decimals: a mean of exactly 4.075 is a tie, although
no double equals it, and is rounded as one.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

# Exact type of single one-decimal business values (scores, CSAT).
EXACT_SUM_TYPE = "decimal(20,6)"
# Wide enough to recover the exact value of a quotient from its nearest double.
ROUNDING_TYPE = "decimal(38,12)"

# Fields of a stored sum: the number of values, then sums of values by their form.
PARTS_TYPE = "struct<n:bigint,thousandths:bigint,fine:decimal(38,20),large:decimal(38,12),huge:decimal(38,0),beyond:double>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_parts(c, weight=None) -> Column:
    """Aggregate: the exact sum of a numeric column, as a struct that ``merge_parts`` adds up.

    Every value goes to one field, in which it is exact: below 10,000 with up to three
    decimals, below 10,000 with up to 20 decimals (smaller digits are rounded value by value), below 1e16, below 1e28.
    Larger values, infinities and NaN are added as doubles. ``weight`` counts a value several times.
    """
    x = _col(c).cast("double")
    size, whole = F.abs(x), F.rint(x * 1000.0)
    short = (size < 1e4) & (whole / 1000.0 == x)
    times = (lambda term, kind: term) if weight is None else (lambda term, kind: term * _col(weight).cast(kind))
    count = F.count(x) if weight is None else F.sum(F.when(x.isNotNull(), _col(weight)))
    sums = {
        "thousandths": times(F.when(short, whole.cast("long")), "long"),
        "fine": times(F.when((size < 1e4) & ~short, x.try_cast("decimal(28,20)")), "decimal(9,0)"),
        "large": times(F.when((size >= 1e4) & (size < 1e16), x.try_cast("decimal(28,12)")), "decimal(9,0)"),
        "huge": times(F.when((size >= 1e16) & (size < 1e28), x.try_cast("decimal(28,0)")), "decimal(9,0)"),
        "beyond": times(F.when(size >= 1e28, x), "double"),
    }
    return F.struct(count.cast("long").alias("n"), *(F.sum(v).alias(k) for k, v in sums.items())).cast(PARTS_TYPE)


def merge_parts(parts, over: WindowSpec | None = None) -> Column:
    """Aggregate: stored sums added up, over a group or a window."""
    p = _col(parts)
    sums = [(k, F.sum(p[k])) for k in ("n", "thousandths", "fine", "large", "huge", "beyond")]
    return F.struct(*((s.over(over) if over is not None else s).alias(k) for k, s in sums)).cast(PARTS_TYPE)


def _beside_thousandths(p: Column) -> Column:
    """What the rarer fields of a stored sum add up to."""
    return sum(F.coalesce(p[k].cast("double"), F.lit(0.0)) for k in ("fine", "large", "huge", "beyond"))


def parts_sum(parts) -> Column:
    """A stored sum as a double; null without values."""
    p = _col(parts)
    return F.when(p["n"] > 0, F.coalesce(p["thousandths"] / 1000.0, F.lit(0.0)) + _beside_thousandths(p))


def parts_mean(parts) -> Column:
    """The mean of the values behind a stored sum; null when there are none."""
    p = _col(parts)
    # Whole numbers divide with a single rounding, so a mean of exactly 87.4 is 87.4.
    whole = (_beside_thousandths(p) == 0) & p["thousandths"].isNotNull()
    return F.when(whole, F.try_divide(p["thousandths"].cast("double"), p["n"] * 1000.0)).otherwise(F.try_divide(parts_sum(p), p["n"]))


def parts_fraction(parts: Row) -> Fraction | None:
    """A stored sum that was read from Spark, as a fraction; null for infinities and NaN."""
    if parts.beyond is not None and not math.isfinite(parts.beyond):
        return None
    return Fraction(parts.thousandths or 0, 1000) + sum(Fraction(x) for x in (parts.fine, parts.large, parts.huge, parts.beyond) if x is not None)


def exact_sum(c) -> Column:
    """Sum of a numeric column, exact until it becomes a double."""
    return parts_sum(exact_parts(c))


def mean_of(c) -> Column:
    """Mean of the non-null values; null when there are none."""
    return parts_mean(exact_parts(c))


def flag_mean_pct(flag) -> Column:
    """Share of a 0/1 flag in percent, computed as mean(flag) * 100."""
    f = _col(flag)
    return F.try_divide(F.sum(f).cast("double"), F.count(f)) * F.lit(100.0)


def pct_of(hits: Column, rows: Column) -> Column:
    """``100 * hits / rows`` in double precision; null when rows is 0."""
    return F.try_divide(hits.cast("double") * F.lit(100.0), rows)


def _rounded(c, how, places: int) -> Column:
    x = _col(c)
    # Values that no decimal holds have no places to round: huge ones, infinities and NaN.
    return F.coalesce(how(x.try_cast(ROUNDING_TYPE), places).cast("double"), x.cast("double"))


def round_even(c, places: int = 2) -> Column:
    """Round the exact value half to even."""
    return _rounded(c, F.bround, places)


def round_half_up(c, places: int = 2) -> Column:
    """Round the exact value half away from zero."""
    return _rounded(c, F.round, places)


def safe_corr(x, y) -> Column:
    """Pearson r that is null, not an error, for constant or tiny inputs."""
    x, y = _col(x), _col(y)
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def band(value: Column, bounds, floor_label: str, null_label: str | None = None) -> Column:
    """Map a number to the label of the first ``(lower_bound, label)`` it reaches."""
    expr = None
    for bound, label in bounds:
        cond = value >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if null_label is not None:
        expr = expr.when(value.isNull(), F.lit(null_label))
    return expr.otherwise(F.lit(floor_label))
