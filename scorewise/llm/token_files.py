"""Token files with directly addressable codes.

Ids are stored in blocks of whole documents, in ascending ``doc_id`` order. Within a
block an id is split into 8-bit chunks. Level 0 holds the lowest chunk of every id;
a bit per entry tells whether more chunks follow, and level k + 1 holds the next
chunk of exactly those entries. A directory with the number of set bits before every
512th entry finds an id's next chunk, so any token can be read without decoding the
block. Small ids take one byte.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.llm.tokens import encode_texts

STRIDE = 512
#: Tokens after which a block is closed; a longer document gets a block of its own.
BLOCK_TOKENS = 1_000_000
BLOCK_SCHEMA = (
    "part int, block int, part_start bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "chunks array<binary>, more array<binary>, ranks array<binary>"
)


def encode_block(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunks, continuation bits and rank directory of every level."""
    chunks, more, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        chunks.append((rest & 255).astype(np.uint8).tobytes())
        follow = rest > 255
        more.append(np.packbits(follow, bitorder="little").tobytes())
        per_stride = np.add.reduceat(follow, np.arange(0, len(follow), STRIDE), dtype=np.int64) if len(follow) else []
        ranks.append(np.concatenate([[0], np.cumsum(per_stride)]).astype("<u4").tobytes())
        rest = rest[follow] >> 8
        if not len(rest):
            return chunks, more, ranks


def decode_block(chunks: list[bytes], more: list[bytes]) -> np.ndarray:
    """All ids of a block."""
    ids = np.zeros(0, np.uint32)
    for c, m in zip(reversed(chunks), reversed(more)):
        level = np.frombuffer(c, np.uint8).astype(np.uint32)
        if len(ids):
            level[np.unpackbits(np.frombuffer(m, np.uint8), count=len(level), bitorder="little").view(bool)] += ids << 8
        ids = level
    return ids


def token_at(chunks: list[bytes], more: list[bytes], ranks: list[bytes], i: int) -> int:
    """The ``i``-th id of a block, reading one chunk and one stride of bits per level."""
    value = 0
    for level, (c, m, r) in enumerate(zip(chunks, more, ranks)):
        value |= c[i] << (8 * level)
        if not m[i >> 3] >> (i & 7) & 1:
            break
        first = i // STRIDE * STRIDE
        bits = int.from_bytes(m[first // 8:i // 8 + 1], "little") & ((1 << (i - first)) - 1)
        i = int.from_bytes(r[4 * (i // STRIDE):4 * (i // STRIDE) + 4], "little") + bits.bit_count()
    return value


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of all ``docs`` (``doc_id``, ``text``) to a new folder ``path``.

    Every document is followed by ``end_id``; null and empty texts are ``end_id`` alone.
    Documents lie in ascending ``doc_id`` order, nulls first, repeated ids ordered by
    text. Other columns are ignored; an empty table gives files without blocks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, written, held = TaskContext.get().partitionId(), 0, 0, 0
        docs_in, sizes, data = [], [], []

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(data), "<u4")
            row = [part, block, written, len(ids), docs_in, sizes, *encode_block(ids)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.list_(pa.binary())] * 3]
            names = [x.split()[0] for x in BLOCK_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            ids_of = encode_texts((x.as_py() for x in batch.column(1)), tokenizer, end_id)
            for doc, ids in zip(batch.column(0).to_pylist(), ids_of):
                if held and held + len(ids) // 4 > BLOCK_TOKENS:
                    yield flush()
                    block, written, held = block + 1, written + held, 0
                    docs_in, sizes, data = [], [], []
                docs_in.append(doc)
                sizes.append(len(ids) // 4)
                data.append(ids)
                held += len(ids) // 4
        if data:
            yield flush()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """Documents of the files at ``path``: ``doc_id``, ``start`` (ids before it in the whole
    corpus), ``n_tokens``, ``ids_crc32`` and, with ``keep_ids``, the ``ids`` themselves."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    starts, total = {}, 0
    for r in blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").toLocalIterator():  # one row per file
        starts[r.part], total = total, total + r.n
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids binary" * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                r = batch.slice(i, 1).to_pylist()[0]
                data = decode_block(r["chunks"], r["more"]).astype("<u4").tobytes()
                sizes = np.array(r["doc_tokens"], np.int64)
                first = np.concatenate([[0], np.cumsum(sizes)])
                parts = [data[4 * a:4 * b] for a, b in zip(first[:-1], first[1:])]
                columns = [pa.array(r["doc_ids"], pa.int64()), pa.array(starts[r["part"]] + r["part_start"] + first[:-1]), pa.array(sizes),
                           pa.array([zlib.crc32(p) for p in parts], pa.int64())] + [pa.array(parts, pa.binary())] * keep_ids
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in schema.split(", ")])

    return blocks.select("part", "part_start", "doc_ids", "doc_tokens", "chunks", "more").mapInArrow(run, schema)
