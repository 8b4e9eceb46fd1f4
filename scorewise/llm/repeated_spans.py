"""Byte spans that earlier documents already hold, removed from whole texts.

Each 50-byte string selects the smallest hash among its runs of GRAM bytes as its mark.
Neighbouring strings mostly share a mark, so a text falls into stretches of strings with one
mark. Two documents that share a 50-byte string have that string in stretches of the same
mark, and inside a shared passage whole stretches are equal. So it takes one row per
stretch, not one per byte, to find what repeats:

1. Equal stretches are settled at once: all but those of the smallest ``doc_id`` go.
2. What remains of a mark with different stretches lies at the edges of shared passages.
   Only there the single strings are compared.

Both steps compare strings of one mark only. They take the marks in SLICES parts, one after
the other, so that only a part of the corpus' hashes is on disk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise.sources.scratch import Scratch

LENGTH, GRAM = 50, 24
SLICES = 4
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTES = np.random.Generator(np.random.PCG64(50)).integers(0, 2**64, 256, np.uint64)


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    bases = np.array([_BASE, pow(_BASE, -1, 2**64)], np.uint64)
    up, down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, b)])) for b in bases)
    return up, down


class Hashes:
    """Hashes of any stretch of a text, from sums over its bytes."""

    def __init__(self, data: bytes):
        self.size = len(data)
        up, self.down = _powers(1 << max(16, len(data).bit_length()))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[np.frombuffer(data, np.uint8)] * up[:len(data)])])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.down[:len(self.sums)][start]
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(32))

    def every(self, length: int) -> np.ndarray:
        """Hash of each run of ``length`` bytes."""
        n = max(0, self.size - length + 1)
        return self.of(slice(0, n), slice(length, length + n))


def stretches(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Mark, hash, first string and number of strings of each stretch."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    h = Hashes(data)
    low, have, want = h.every(GRAM), 1, LENGTH - GRAM + 1
    while have < want:
        step = min(have, want - have)
        low, have = np.minimum(low[:-step], low[step:]), have + step
    at = np.concatenate([[0], np.nonzero(low[1:] != low[:-1])[0] + 1])
    n = np.diff(np.append(at, len(low)))
    return low[at], h.of(at, at + n + LENGTH - 1), at, n


def _data(text: pa.Scalar) -> bytes:
    return text.as_buffer().to_pybytes() if text.is_valid else b""


def _stretch_rows(docs: DataFrame, part: int) -> DataFrame:
    """Stretches of each text whose marks belong to one of the SLICES parts."""
    names = ["doc_id", "mark", "hash", "at", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                b = whole.slice(first, 500)
                found = [stretches(_data(t)) for t in b.column(1)]
                mark, hashed, at, n = (np.concatenate(c) for c in zip(*found))
                mine = mark % np.uint64(SLICES) == part
                ids = b.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found])[mine]))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c[mine].view(np.int64)) for c in (mark, hashed, at, n))], names)

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(run, "doc_id bigint, mark bigint, hash bigint, at bigint, n bigint")


def _edge_texts(texts: DataFrame) -> DataFrame:
    """The bytes of each stretch in ``edges`` of each text."""
    names = ["doc_id", "part", "mark", "at", "bytes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc, text, edges in zip(b.column(0), b.column(1), b.column(2)):
                data, e = _data(text), edges.values
                mark, at, n = (e.field(k).to_numpy() for k in ("mark", "at", "n"))
                part = (mark.view(np.uint64) % np.uint64(SLICES)).astype(np.int32)
                cut = pa.array([data[i:j] for i, j in zip(at.tolist(), (at + n + LENGTH - 1).tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), doc.as_py())), pa.array(part), pa.array(mark), pa.array(at), cut], names)

    return texts.mapInArrow(run, "doc_id bigint, part int, mark bigint, at bigint, bytes binary")


def _repeated_strings(edges: DataFrame) -> DataFrame:
    """The single strings of ``edges`` that an earlier document holds, too."""
    strings = edges.select("doc_id", "mark", "at", "bytes", F.explode(F.sequence(F.lit(0), F.length("bytes") - LENGTH)).alias("k"))
    strings = strings.select("doc_id", "mark", F.xxhash64(F.substring("bytes", F.col("k") + 1, F.lit(LENGTH))).alias("hash"), (F.col("at") + F.col("k")).alias("at"))
    earliest = F.min("doc_id").over(Window.partitionBy("mark", "hash"))
    return strings.withColumn("earliest", earliest).where("doc_id > earliest").select("doc_id", "at", F.lit(1).cast("long").alias("n"))


def _cut(texts: DataFrame) -> DataFrame:
    """Remove the bytes under the strings in ``spans`` of each text."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, spans in zip(b.column(1), b.column(2)):
                data = _data(text)
                steps = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    at, n = (spans.values.field(k).to_numpy() for k in ("at", "n"))
                    np.add.at(steps, at, 1)
                    np.add.at(steps, at + n + LENGTH - 1, -1)
                gone = np.cumsum(steps[:-1]) > 0
                starts = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), starts, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()]))], names)

    return texts.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """Cut from ``docs`` (``doc_id``, ``text``) every byte under a 50-byte string of an earlier document.

    Texts are compared as UTF-8 bytes and as they came in, so an earlier document's own cuts
    don't matter. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the remaining bytes. Null texts are empty; texts of fewer than 50 bytes stay
    whole, and so do rows without ``doc_id``. A ``doc_id`` stands for one text, which may be
    repeated. Other columns are ignored.
    """
    with Scratch(docs.sparkSession) as scratch:
        mark = Window.partitionBy("mark")
        earliest = F.min("doc_id").over(Window.partitionBy("mark", "hash"))

        def shared_stretches(part: int) -> DataFrame:
            rows = _stretch_rows(docs, part).withColumns({"low": F.min("doc_id").over(mark), "high": F.max("doc_id").over(mark),
                                                          "one": F.min("hash").over(mark), "other": F.max("hash").over(mark)}).where("low < high")
            found = rows.withColumn("settled", F.col("doc_id") > earliest).where("settled or one <> other")
            return scratch.save(found.select("doc_id", "mark", "at", "n", "settled"), f"stretches-{part}")

        shared = reduce(DataFrame.unionByName, [shared_stretches(k) for k in range(SLICES)])
        edges = shared.where("not settled").groupBy("doc_id").agg(F.collect_set(F.struct("mark", "at", "n")).alias("edges"))
        texts = scratch.save(_edge_texts(docs.select("doc_id", "text").join(edges, "doc_id")), "edges")
        single = [scratch.save(_repeated_strings(texts.where(F.col("part") == k)), f"strings-{k}") for k in range(SLICES)]
        scratch.drop("edges")

        gone = reduce(DataFrame.unionByName, [shared.where("settled").select("doc_id", "at", "n"), *single])
        spans = gone.groupBy("doc_id").agg(F.collect_set(F.struct("at", "n")).alias("spans"))
        return scratch.keep(_cut(docs.select("doc_id", "text").join(spans, "doc_id", "left")), "kept")
