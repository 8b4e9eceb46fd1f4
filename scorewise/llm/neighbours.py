"""Approximate nearest neighbours by balanced posting lists.

Centroids come from a bounded sample, split in two again and again until every part is
small, so the lists are balanced. The sample bounds their number, so every vector is
compared with all of them. It is put on the list of its nearest centroid, and vectors near
a boundary on the lists beyond it too. A query reads only the lists whose centroids are not
much farther away than its nearest one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise.sources.scratch import Scratch

#: Vectors of one list that a task compares at once.
BLOCK = 8192


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # keeps very small and very large vectors in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def balanced_centroids(x: np.ndarray, most: int) -> np.ndarray:
    """Centres of parts with at most ``most`` of the unit vectors ``x`` (equal vectors stay together)."""
    done, todo = [], [x]
    while todo:
        part = todo.pop()
        center = part.mean(0)
        if len(part) > most and (part != part[0]).any():
            far = part[np.argmin(part @ center)]
            axis = far - part[np.argmin(part @ far)]
            for _ in range(8):  # two means, cut at the median so that both halves are equal
                side = part @ axis
                upper = side > np.median(side)
                if not upper.any() or upper.all():
                    upper = side > side.min()
                axis = part[upper].mean(0) - part[~upper].mean(0)
            todo += [part[upper], part[~upper]]
        else:
            done.append(center if np.abs(center).max() > 1e-9 else part[0])
    return _unit(np.array(done))


def nearest_centroids(centroids: np.ndarray, x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest centroids of each unit vector, nearest first, and their distances."""
    score = x @ centroids.T
    lists = np.argsort(-score, axis=1, kind="stable")[:, :width]
    return lists, np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(score, lists, 1)))


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows that have a direction: no null, empty, zero or non-finite vector."""
    e = F.col("embedding").cast("array<double>")
    fine = F.forall(e, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(e, lambda v: v != 0)
    return vectors.select("vec_id", e.alias("embedding")).where(F.col("vec_id").isNotNull() & e.isNotNull() & fine)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _on_lists(vectors: DataFrame, centroids: np.ndarray, width: int, ratio: float) -> DataFrame:
    """A row for each list that a vector belongs to or reads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                b = whole.slice(at, 512)
                lists, away = nearest_centroids(centroids, _unit(_matrix(b.column("embedding"))), width)
                row, place = np.nonzero(away <= (1 + ratio) * away[:, :1] + 1e-6)
                picked = b.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(lists[row, place].astype(np.int32))], ["vec_id", "embedding", "list"])

    return vectors.mapInArrow(run, "vec_id bigint, embedding array<double>, list int")


def _compare(k: int):
    def run(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(members):
            v, ids = np.vstack(members["embedding"]), members["vec_id"].to_numpy()
            units, norms = _unit(v), np.sqrt((v * v).sum(1))
            for query, q in zip(queries["vec_id"], queries["embedding"]):
                near = units @ _unit(q[None])[0]
                near[ids == query] = -np.inf
                few = min(len(ids), k + 1)
                rows = np.nonzero(near >= np.partition(near, -few)[-few] - 1e-9)[0]
                rows = rows[ids[rows] != query]
                score = (v[rows] * q).sum(1) / (norms[rows] * np.sqrt((q * q).sum()))
                best = np.lexsort((ids[rows], -score))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[rows][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})

    return run


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, sample_rows: int = 20_000, list_rows: int = 32,
                       probes: int = 48, probe_share: float = 1 / 6, spread: float = 0.1, reach: float = 0.5) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id``, ``embedding``) with the largest cosine to each query.

    Queries are the rows for which the condition ``is_query`` holds; a query is no
    neighbour of its own. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, ties going
    to the smaller ``vec_id``. The centroids are fitted on at most ``sample_rows`` rows, with
    ``list_rows`` of them to a list; every row is indexed. A query reads at most ``probes`` lists
    or, where that is more, ``probe_share`` of all lists, so recall holds as tables grow. One that
    finds fewer than ``k`` rows on its lists reads all lists. Vectors that are null, empty, zero or hold null or
    non-finite values take no part; all others must have one length. Other columns are ignored.
    """
    with Scratch(vectors.sparkSession) as scratch:
        rows = _usable(vectors)
        # Of equal vectors only the first k + 1 can be among k neighbours.
        order = Window.partitionBy("embedding").orderBy("vec_id")
        members = rows.dropDuplicates(["vec_id", "embedding"]).withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k + 1).drop("_n")
        members = scratch.save(members, "members")
        sample = members.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow().column("embedding").combine_chunks()
        empty = vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
        if not len(sample):
            return empty
        centroids = balanced_centroids(_unit(_matrix(sample)), list_rows)
        probes = max(probes, math.ceil(probe_share * len(centroids)))
        placed = _on_lists(members, centroids, 4, spread)
        blocks = scratch.save(placed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")), "list_sizes")
        placed = scratch.save(placed.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")).drop("blocks"), "postings")
        queries = scratch.save(rows.where(is_query), "queries")

        def answers(asked: DataFrame) -> DataFrame:
            asked = asked.join(blocks, "list").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            found = asked.groupBy("list", "block").cogroup(placed.groupBy("list", "block")).applyInPandas(_compare(k), "query_id bigint, vec_id bigint, score double")
            best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
            return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

        first = scratch.save(answers(_on_lists(queries, centroids, probes, reach)), "answers")
        enough = first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k).select(F.col("query_id").alias("vec_id"))
        short = queries.join(enough, "vec_id", "left_anti").withColumn("list", F.explode(F.sequence(F.lit(0), F.lit(len(centroids) - 1))))
        again = scratch.save(answers(short), "second_answers")
        result = first.join(again.select("query_id").distinct(), "query_id", "left_anti").unionByName(again)
        return scratch.keep(result.select("query_id", "rank", "vec_id", "score"), "neighbours")
