"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

A document is the set of its 5-word shingles. Each document gets a sketch of SIZE
coordinates, two of which agree with the probability of the sets' Jaccard similarity.
The sketch throws the shingles into SIZE bins over and over: round i puts every shingle
into a random bin, and after SIZE such rounds round i + SIZE puts all into bin i. A
coordinate keeps the smallest value of the first round that reached it. So every
coordinate fills, one round is enough for most of a long text, and estimates concentrate
as if all coordinates were independent.

Bands of the sketch bring similar documents together; two documents at the least
similarity to link share none of them about once in a million. Documents that share a
band, directly or through others, form a group. Inside groups links are confirmed on
the full sets, without comparing all pairs: first a few pivots are compared with every
member. Each link that is still missing then has an end outside the largest component,
so those outsiders are compared with every member. Groups are dealt out in blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise.llm.columns import unused_name
from scorewise.llm.components import connected_components
from scorewise.llm.tokens import release_encoders
from scorewise.sources.scratch import Scratch, small_side

SHINGLE_WORDS, MIN_PERCENT = 5, 75
BAND_ROWS, BANDS = 6, 72
SIZE = BAND_ROWS * BANDS
PIVOTS = 64
#: Members of a group that one task compares at once.
BLOCK = 2048
#: Documents whose sets are built and handed on together.
SLICE = 500
_SPACE = re.compile(r"[\x20\x09-\x0D]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def _mix(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit values of ``x``."""
    x = x + np.uint64(0x632BE59BD9B4E019)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_ROUNDS = _mix(np.arange(2 * SIZE, dtype=np.uint64))[:, None]


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; fewer words make one shingle."""
    text = text or ""
    words = [w for w in _SPACE.split(text.lower() if text.isascii() else text.translate(_LOWER)) if w]
    if not words:
        return np.zeros(0, np.uint64)
    codes, distinct = pd.factorize(np.array(words, object))
    hashes = pd.util.hash_array(distinct, categorize=False)[codes]
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    total = np.full(n, len(words) if n == 1 else SHINGLE_WORDS, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        total = _mix(total ^ hashes[i:i + n])
    return np.unique(total)


def sketch(items: np.ndarray) -> np.ndarray:
    """SIZE coordinates of a non-empty set of hashes."""
    out = np.full(SIZE, np.iinfo(np.uint64).max, np.uint64)
    low, at, step = np.uint64(16), 0, max(1, 8192 // len(items))
    while at < 2 * SIZE and out.max() == np.iinfo(np.uint64).max:
        # Several rounds at a time; the round stands in the high bits, so the first one wins.
        rounds = np.arange(at, min(at + step, SIZE if at < SIZE else 2 * SIZE), dtype=np.uint64)
        h = _mix(items + _ROUNDS[at:at + len(rounds)])
        value = (rounds[:, None] << np.uint64(48)) | (h >> low)
        if at < SIZE:
            np.minimum.at(out, ((h & np.uint64(0xFFFF)) * np.uint64(SIZE) >> low).ravel().astype(np.int64), value.ravel())
        else:
            bins = rounds.astype(np.int64) - SIZE
            out[bins] = np.minimum(out[bins], value.min(1))
        at += len(rounds)
    return out


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    rows = coordinates.reshape(BANDS, BAND_ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        key = _mix(key ^ rows[:, i])
    return key.view(np.int64)


def linked(a: np.ndarray, sizes: np.ndarray, owners: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Which of the sets in ``items`` (set ``owners[i]`` holds ``items[i]``) link with the sorted set ``a``."""
    at = np.searchsorted(a, items)
    at[at == len(a)] = 0
    both = np.bincount(owners[a[at] == items], minlength=len(sizes))
    return 100 * both >= MIN_PERCENT * (len(a) + sizes - both)


def _sets(docs: DataFrame, with_bands: bool) -> DataFrame:
    """Set size, set checksums and either band keys or the set itself per document."""
    kind = "bands array<bigint>" if with_bands else "items binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        for b in (b.slice(at, SLICE) for b in batches for at in range(0, b.num_rows or 1, SLICE)):
            rows = []
            for text in b.column(1):
                s = shingles(text.as_py())
                more = (band_keys(sketch(s)) if len(s) else []) if with_bands else s.tobytes()
                rows.append((len(s), int(s.sum().view(np.int64)) if len(s) else 0, int(_mix(s).sum().view(np.int64)) if len(s) else 0, more))
            columns = list(zip(*rows)) or [[]] * 4
            types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()) if with_bands else pa.binary()]
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", "n_shingles", "sum1", "sum2", kind.split()[0]])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id bigint, n_shingles bigint, sum1 bigint, sum2 bigint, {kind}")


def _links(compared: DataFrame, members: DataFrame) -> DataFrame:
    """Links between ``compared`` (``group``, ``block``, ``part``, ``id``, ``items``) and the ``members`` of the same keys."""

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            sets = [np.frombuffer(x, np.uint64) for x in right["items"]]
            sizes, ids = np.array([len(s) for s in sets]), right["id"].to_numpy()
            owners, items = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
            for a, x in zip(left["id"], left["items"]):
                near = ids[linked(np.frombuffer(x, np.uint64), sizes, owners, items)]
                out.append(pd.DataFrame({"a": a, "b": near[near != a]}))
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    keys = ["group", "block", "part"]
    return compared.groupBy(keys).cogroup(members.groupBy(keys)).applyInPandas(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Link documents of ``docs`` (``doc_id``, ``text``) whose similarity is at least 75 %.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that links
    lead to) and ``kept`` (``doc_id`` is that smallest one). Null, empty and blank texts have
    no shingles and no links. Repeated ``doc_id`` with equal texts give a row each; a null
    ``doc_id`` takes no part in links; different texts under one ``doc_id`` pass on links to each other. Other columns are ignored.
    """
    with Scratch(docs.sparkSession) as scratch:
        base = scratch.save(_sets(docs, True), "sketches")
        same = ["n_shingles", "sum1", "sum2"]
        # Documents with equal sets are one class, named by its smallest doc_id.
        classes = scratch.save(
            base.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("id")), "classes")
        bands = classes.select("id", F.explode("bands").alias("band"))
        stars = bands.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("_top")).where("b < _top").select("band", "b")
        near = scratch.save(bands.join(stars, "band").where("id <> b").select(F.col("id").alias("a"), "b").distinct(), "shared_bands")
        groups = connected_components(near, scratch, "groups")

        spread = F.pmod(F.xxhash64("id", F.lit(1)), F.ceil(F.col("n") / BLOCK)).cast("int")
        sized = groups.join(groups.groupBy("component").agg(F.count(F.lit(1)).alias("n")), "component")
        placed = sized.select(F.col("node").alias("id"), F.col("component").alias("group"), "n").withColumn("block", spread)
        texts = docs.select("doc_id", "text").join(small_side(placed.select(F.col("id").alias("doc_id"))), "doc_id", "left_semi")
        members = scratch.save(placed.join(_sets(texts, False).select(F.col("doc_id").alias("id"), "items"), "id").withColumn("part", F.lit(0)), "members")
        order = Window.partitionBy("group").orderBy(F.xxhash64("id"), "id")
        first = members.withColumn("_at", F.row_number().over(order)).where(F.col("_at") <= PIVOTS)
        every_block = F.explode(F.sequence(F.lit(0), (F.ceil(F.col("n") / BLOCK) - 1).cast("int")))
        pivots = first.select("group", "id", "items", "part", every_block.alias("block"))
        links = scratch.save(_links(pivots, members), "pivot_links")
        linked_once = connected_components(links, scratch, "first")

        # Outsiders of groups in which not every member was a pivot.
        large = members.where(F.col("n") > PIVOTS).select("id", "group", "n").join(linked_once.withColumnRenamed("node", "id"), "id", "left") \
            .withColumn("component", F.coalesce("component", "id"))
        sizes = large.groupBy("group", "component").agg(F.count(F.lit(1)).alias("size"))
        largest = sizes.groupBy("group").agg(F.max(F.struct("size", "component"))["component"].alias("largest"))
        outside = scratch.save(large.join(largest, "group").where("component <> largest").select("id"), "outsiders")
        part = F.pmod(F.xxhash64("id", F.lit(2)), F.ceil(F.col("n") / BLOCK)).cast("int")
        left = scratch.save(members.join(outside, "id", "left_semi").withColumn("part", part), "outsider_sets")
        parts = left.select("group", (F.col("part") + 0).alias("part")).distinct()
        rest = _links(left.select("group", "id", "items", "part", every_block.alias("block")), members.drop("part").join(parts, "group"))
        all_links = scratch.save(links.unionByName(rest), "links")
        found = connected_components(all_links, scratch, "components")

        named = classes.select(*same, "id").join(found.withColumnRenamed("node", "id"), "id", "left") \
            .select(*same, F.coalesce("component", "id").alias("component_id"))
        rows = base.select("doc_id", *same).join(named, same, "left")
        component = F.when(F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.coalesce("component_id", "doc_id"))
        return scratch.keep(rows.select("doc_id", "n_shingles", component.alias("component_id"))
                            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))), "near_duplicates")


def remove_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its columns.

    The one with the smallest ``doc_id`` stays, a null one only if there is no other. Every
    row is judged by its own text, whether its ``doc_id`` is null or repeats. Rows without
    words all stay.
    """
    row = unused_name(docs, "_row")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    found = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).where("n_shingles > 0")
    found = found.groupBy(F.col("doc_id").alias(row), "component_id").agg(F.count(F.lit(1)).alias("n"))
    ids = rows.select(F.col(row), F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", F.col(row).alias("key")).alias("place")).distinct()
    first = found.join(ids, row).groupBy("component_id").agg(F.min("place")["key"].alias("first"))
    marked = found.join(first, "component_id").select(row, (F.col(row) == F.col("first")).alias("stays"), "n").where("n > 1 or not stays")
    marked = Scratch(docs.sparkSession).keep(marked, "marked")
    left = rows.join(small_side(marked.select(row)), row, "left_anti")
    repeated = marked.where("stays").select(row)
    if not repeated.isEmpty():
        left = left.unionByName(rows.join(small_side(repeated), row, "left_semi").dropDuplicates([row]))
    return left.select(*docs.columns)
