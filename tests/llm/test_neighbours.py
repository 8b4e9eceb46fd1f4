"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewise.llm import neighbours, queries


def _truth(rows, step, k):
    fine = [(i, np.array(v, float)) for i, v in rows if i is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    ids, x = np.array([i for i, _ in fine]), np.array([v for _, v in fine])
    out = {}
    for i, q in fine:
        if i % step == 0:
            score = (x * q).sum(1) / (np.sqrt((x * x).sum(1)) * np.sqrt((q * q).sum()))
            order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
            out[i] = [(int(ids[j]), score[j]) for j in order]
    return out


def _check(found, truth, least):
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    assert got.keys() == {q for q, v in truth.items() if v}
    hits = 0
    for q, near in got.items():
        assert len(near) == len(truth[q]) and near == sorted(near, key=lambda x: (-x[1], x[0]))
        hits += len({i for i, _ in near} & {i for i, _ in truth[q]})
    assert hits >= least * sum(map(len, truth.values()))


@pytest.mark.parametrize("folder", ["odd_dir", "sf01"])
def test_recall_on_the_table(spark, folder, request):
    data_folder = request.getfixturevalue(folder)
    table = queries.table(spark, data_folder, "embeddings")
    truth = _truth([(r.vec_id, r.embedding) for r in table.collect()], 50, 5)
    _check(queries.nearest_embeddings(spark, data_folder), truth, 0.9)


def test_recall_with_many_lists(spark):
    # Made-up vectors in ten wide, overlapping groups, where neighbours lie on many lists.
    rng = np.random.default_rng(2)
    groups = rng.normal(0, 0.009, (10, 64))
    x = groups[rng.integers(0, 10, 20_000)] + rng.normal(0, 0.125, (20_000, 64))
    frame = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id bigint, embedding array<double>")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(frame, F.col("vec_id") % 100 == 0).collect()}
    truth = {(q, int(i)) for q in range(0, len(x), 100) for i in np.argsort(-(x @ x[q]))[1:6]}
    assert len(found & truth) >= 0.9 * len(truth)


def test_odd_and_equal_vectors(spark):
    rng = np.random.default_rng(0)
    inf, nan = float("inf"), float("nan")
    rows = [(0, None), (2, [0.0] * 4), (4, [1.0, None, 0.0, 1.0]), (6, [nan, 1.0, 1.0, 1.0]), (8, [inf, 1.0, 1.0, 1.0]), (None, [1.0] * 4)]
    rows += [(10 + i, [1.0, 2.0, 3.0, 4.0]) for i in range(300)] + [(1000 + i, rng.normal(size=4).tolist()) for i in range(200)] + [(1000, [1e-30, 0.0, 0.0, 0.0])]
    frame = spark.createDataFrame([(*r, 1) for r in rows if r[0] != 1000], "vec_id bigint, embedding array<double>, list int")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 2 == 0)
    _check(found, _truth([r for r in rows if r[0] != 1000], 2, 5), 0.9)
    assert neighbours.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0
    few = frame.where("vec_id in (10, 11, 1002)")
    assert neighbours.nearest_neighbours(few, F.lit(True)).count() == 6
