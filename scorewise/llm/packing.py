"""Best-fit packing of tokenized documents into sequences of a fixed length.

Which lengths share a sequence depends only on how many pieces there are of each
length, and there are at most as many lengths as a sequence has tokens. So the
packing itself works on a count per length, whatever the size of the corpus:

1. Pieces longer than a third of the capacity fit at most twice into a sequence.
   From the longest down, each is matched with the longest one that still fits.
2. Shorter pieces, again from the longest down, go into the smallest gap that
   takes them, and into new sequences when no gap does.

Spark then gives every piece its place: the pieces of one length are numbered over
all tasks, and the number decides which of the planned slots a piece takes.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise.llm.tokens import encode_texts
from scorewise.sources.scratch import Scratch

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary, task int, nth bigint"


def piece_lengths(n: int, capacity: int) -> list[int]:
    """Cut ``n`` tokens into full pieces; the first one takes the remainder."""
    full, rest = divmod(n, capacity)
    return [rest] * bool(rest) + [capacity] * full


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Pack ``counts[length]`` pieces; returns (number of sequences, [(length, pieces in each)])."""
    left = Counter({k: n for k, n in counts.items() if n})
    open_by_gap: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)
    large = sorted((k for k in left if 3 * k > capacity), reverse=True)
    for size in large:
        while left[size]:
            fits = min(size, capacity - size)
            mate = next((m for m in large if m <= fits and left[m] > (m == size)), None)
            if mate is None:
                n, inside, used = left[size], [(size, 1)], size
            elif mate == size:
                n, inside, used = left[size] // 2, [(size, 2)], 2 * size
            else:
                n, inside, used = min(left[size], left[mate]), [(size, 1), (mate, 1)], size + mate
            for k, each in inside:
                left[k] -= n * each
            open_by_gap[capacity - used].append((n, inside))

    for size in sorted((k for k in left if left[k]), reverse=True):
        for gap in range(size, capacity + 1):
            while left[size] and open_by_gap[gap]:
                n, inside = open_by_gap[gap].pop()
                each = gap // size
                full = min(n, left[size] // each)
                rest = min(each, left[size] - full * each) if full < n else 0
                left[size] -= full * each + rest
                if full:
                    open_by_gap[gap - each * size].append((full, [*inside, (size, each)]))
                if rest:
                    open_by_gap[gap - rest * size].append((1, [*inside, (size, rest)]))
                if n - full - bool(rest):
                    open_by_gap[gap].append((n - full - bool(rest), inside))
        if left[size]:
            each = capacity // size
            full, rest = divmod(left[size], each)
            if full:
                open_by_gap[capacity - each * size].append((full, [(size, each)]))
            if rest:
                open_by_gap[capacity - rest * size].append((1, [(size, rest)]))
            left[size] = 0
    return [x for gap in sorted(open_by_gap) for x in open_by_gap[gap]]


class Slots:
    """Looks up the place of the n-th piece of a length, for whole arrays at once."""

    def __init__(self, plan: list[tuple[int, list[tuple[int, int]]]]):
        rows, taken, sequence = [], Counter(), 0
        for n, inside in plan:
            offset = 0
            for size, each in inside:
                rows.append((size, taken[size], sequence, each, offset))
                taken[size] += n * each
                offset += size * each
            sequence += n
        rows.sort()
        self.size, self.first, self.sequence, self.each, self.offset = (
            np.array(x, np.int64) for x in (zip(*rows) if rows else [[]] * 5)
        )
        self.starts = {int(s): (int(a), int(b)) for s in np.unique(self.size)
                       for a, b in [np.searchsorted(self.size, [s, s + 1])]}

    def place(self, size: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        row = np.zeros(len(size), np.int64)
        for s in np.unique(size):
            a, b = self.starts[int(s)]
            mine = size == s
            row[mine] = a + np.searchsorted(self.first[a:b], nth[mine], "right") - 1
        k = nth - self.first[row]
        return self.sequence[row] + k // self.each[row], self.offset[row] + k % self.each[row] * size


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Pieces of every document, each with its number among the task's pieces of that length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        rows: list[tuple] = []
        held = 0

        def flush() -> pa.RecordBatch:
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "nth"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            ids_of = encode_texts((x.as_py() for x in batch.column(1)), tokenizer, end_id)
            for doc, ids in zip(batch.column(0).to_pylist(), ids_of):
                start = 0
                for k, n in enumerate(piece_lengths(len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + n)]
                    rows.append((doc, k, start, n, zlib.crc32(part), part if keep_ids else None, task, seen[n]))
                    seen[n] += 1
                    start += n
                    held += 4 * n if keep_ids else 64
                if held > 16_000_000:
                    yield flush()
                    rows, held = [], 0
        if rows:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """Pack all ``docs`` (``doc_id``, ``text``) into as few sequences as the method finds.

    Every document becomes its token ids and ``end_id``; null and empty texts are
    ``end_id`` alone. Only documents longer than ``capacity`` are cut. Returns one row
    per piece: ``doc_id``, ``piece``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``, and with ``keep_ids`` the
    ids as little-endian unsigned 32-bit integers. Repeated ``doc_id`` are packed as
    separate documents, other columns are ignored, and an empty table gives no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        pieces = scratch.save(tokenized_pieces(docs, tokenizer, capacity, end_id, keep_ids), "pieces")
        per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
        counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
        slots = Slots(plan_sequences(counts, capacity))
        before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
        earlier = per_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
        numbered = pieces.join(earlier, ["task", "length"]).withColumn("nth", F.col("nth") + F.col("earlier"))
        columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
        schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, " \
            + "ids binary, " * keep_ids + "sequence_id bigint, offset bigint"

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                sequence, offset = slots.place(b.column("length").to_numpy(), b.column("nth").to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [*(b.column(c) for c in columns), pa.array(sequence), pa.array(offset)], [*columns, "sequence_id", "offset"]
                )

        return scratch.keep(numbered.select(*columns, "nth").mapInArrow(place, schema), "packed")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence with its ids in order, from ``pack_documents(..., keep_ids=True)``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.array_join(F.transform(parts, lambda p: F.hex(p["ids"])), "").alias("_hex")
    ).select("sequence_id", "n_tokens", F.unhex("_hex").alias("ids"))
