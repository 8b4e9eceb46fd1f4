"""Means equal those of exact fractions for values of any size, however rows are split."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from scorewise.functions.numeric import exact_parts, mean_of, merge_parts, parts_mean, round_even


def _mean(values: list[float | None]) -> float | None:
    known = [v for v in values if v is not None]
    if not known:
        return None
    if not all(map(math.isfinite, known)):
        return sum(known)
    return float(sum(Fraction(repr(v)) for v in known) / len(known))


def _groups() -> dict[str, list[float | None]]:
    rng = random.Random(5)
    return {
        "huge": [1e15, 3.5, 88.2], "fine": [84.9999999], "infinite": [math.inf, 1.0], "both infinities": [math.inf, -math.inf],
        "none": [None, None], "cancels": [1e15, -1e15, 0.1], "far apart": [1e20, 0.25, -1e20], "whole": [float(2**53), 1.0, 1.0],
        "scores": [round(rng.uniform(0, 100), 1) for _ in range(999)] + [None], "thirds": [k / 3 for k in range(500)],
        "minutes": [rng.uniform(0, 10) ** rng.randint(1, 14) for _ in range(500)], "tie": [4.05, 4.1], "beyond": [1e300, 1e300], "small": [1e-9, 3e-9],
    }


@pytest.mark.parametrize("parts", [1, 7])
def test_means_equal_fractions(spark, parts):
    groups = _groups()
    rows = [(k, v) for k, vs in groups.items() for v in vs]
    random.Random(parts).shuffle(rows)
    df = spark.createDataFrame(rows, "k string, v double").repartition(parts)
    got = {r.k: r for r in df.groupBy("k").agg(mean_of("v").alias("m"), round_even(mean_of("v")).alias("r")).collect()}
    stored = df.groupBy("k", F.spark_partition_id().alias("p")).agg(exact_parts("v").alias("s")).groupBy("k").agg(parts_mean(merge_parts("s")).alias("m"))
    merged = {r.k: r.m for r in stored.collect()}
    for k, values in groups.items():
        want = _mean(values)
        for m in (got[k].m, merged[k]):
            assert m == want or (m is not None and (math.isnan(m) and math.isnan(want) or math.isclose(m, want, rel_tol=3e-16))), (k, m, want)
        assert str(merged[k]) == str(got[k].m)
    assert got["tie"].r == 4.08 and got["infinite"].r == math.inf and got["fine"].m == 84.9999999
    weighted = df.where("k = 'minutes'").agg(parts_mean(exact_parts("v", F.lit(3))).alias("m")).first()
    assert math.isclose(weighted.m, got["minutes"].m, rel_tol=3e-16)
