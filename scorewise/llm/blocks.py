"""Look-ups from whole texts in tables that are too large to hand to every task.

A task gathers the keys of its documents in blocks. A block lists each distinct key once;
documents refer to a key by its place in that list. Only these lists meet the large table,
by an ordinary join, and what they find returns to the documents of the block. So a key
that every document holds is joined once per block, and a task holds one block at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: References to keys, and distinct keys, that complete a block.
BLOCK_REFS, BLOCK_KEYS = 4_000_000, 400_000
_ROWS = 20_000


def pack_refs(places: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending places and how often each occurs, compressed."""
    both = np.concatenate([np.diff(places, prepend=0), times]).astype("<u4")
    return len(places).to_bytes(4, "little") + pa.compress(both.view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def unpack_refs(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = int.from_bytes(packed[:4], "little")
    raw = pa.decompress(packed[4:], decompressed_size=8 * n, codec="zstd", asbytes=True)
    both = np.frombuffer(raw, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)
    return np.cumsum(both[:n]), both[n:]


def block_ids() -> Iterator[int]:
    """Numbers for the blocks of this task that no other task uses."""
    first = TaskContext.get().partitionId() << 32
    while True:
        yield first
        first += 1


def block_rows(schema: pa.Schema, block: int, docs: list[dict], keys: dict[str, pa.Array]) -> Iterator[pa.RecordBatch]:
    """The rows of one block: its documents, then its keys with columns of their own."""
    for at in range(0, len(docs), _ROWS):
        yield pa.RecordBatch.from_pylist([{"block": block} | d for d in docs[at:at + _ROWS]], schema)
    size = len(next(iter(keys.values())))
    for at in range(0, size, _ROWS):
        n = min(_ROWS, size - at)
        known = {k: v[at:at + n] for k, v in keys.items()} | {"block": pa.array(np.full(n, block)), "place": pa.array(np.arange(at, at + n, dtype=np.int32))}
        yield pa.RecordBatch.from_arrays([known[f.name] if f.name in known else pa.nulls(n, f.type) for f in schema], schema=schema)


def look_up(blocks: DataFrame, key: str, values: DataFrame, doc_columns: list[str], reduce: Callable, schema: str) -> DataFrame:
    """Join the keys of ``blocks`` with ``values`` and hand each block to ``reduce``.

    ``reduce(docs, found)`` gets two Arrow tables: the documents of a block, and ``place``
    with the columns of ``values`` for each of its keys. Every key must have a value.
    """
    entries = blocks.where("place is not null").select(F.col("block").alias("of_block"), "place", key).join(values, key).drop(key)
    docs = blocks.where("place is null").select("block", *doc_columns)
    return docs.groupBy("block").cogroup(entries.groupBy("of_block")).applyInArrow(reduce, schema)
