"""The trie of shared conversation prefixes, built from adaptive radix trees.

A turn's id is a fixed-width, big-endian number: the first 16 bytes of the SHA-256 of its
role and text. A conversation's key is its turn ids one after the other, so conversations
that start with the same turns have keys that start with the same bytes.

Keys are sorted over the whole table and cut into chunks of bounded size. A task puts the
keys of a chunk into an adaptive radix tree, which merges bytes without branches into one
step and changes the layout of a node as it grows. Branches may lie anywhere, but only depths that are a
whole number of turns become nodes of the trie. Because a chunk is an interval of the
sorted keys, only the prefixes of its first and last key can go on in other chunks. These
few are merged afterwards, so a first turn or a conversation that a third of all rows
share is never gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewise.sources.scratch import Scratch, small_side

TURN_BYTES = 16
#: Most bytes of keys that one tree holds.
CHUNK_BYTES = 1 << 24
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
_LOCAL = f"{_NODE}, ends_sha256 string, prefix binary, parent binary, length bigint, ends string"


class RadixNode:
    """A node of an adaptive radix tree.

    ``path`` holds the bytes between the parent's branch and this node, ``rows`` the rows
    whose key ends here. Up to 16 children are found by scanning their bytes, up to 48
    through an index of 256 slots, more in a table with a place for every byte.
    """

    __slots__ = ("path", "rows", "index", "children")

    def __init__(self, path: bytes, rows: list[int]):
        self.path, self.rows, self.index, self.children = path, rows, bytearray(), []

    def child(self, byte: int) -> RadixNode | None:
        if self.index is None:
            return self.children[byte]
        if len(self.index) <= 16:
            at = self.index.find(byte)
            return self.children[at] if at >= 0 else None
        at = self.index[byte]
        return self.children[at - 1] if at else None

    def put(self, byte: int, node: RadixNode) -> None:
        """Add a child for a byte that has none, or replace the one it has."""
        if self.index is None:
            self.children[byte] = node
            return
        small = len(self.index) <= 16
        at = self.index.find(byte) if small else self.index[byte] - 1
        if at >= 0:
            self.children[at] = node
            return
        if len(self.children) == 16:
            slots = bytearray(256)
            for k, b in enumerate(self.index):
                slots[b] = k + 1
            self.index, small = slots, False
        elif len(self.children) == 48:
            self.children = [self.children[k - 1] if k else None for k in self.index]
            self.index = None
            self.children[byte] = node
            return
        self.children.append(node)
        if small:
            self.index.append(byte)
        else:
            self.index[byte] = len(self.children)

    def branches(self) -> list[RadixNode]:
        return [c for c in self.children if c is not None]


def _shared_length(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def insert(root: RadixNode, key: bytes, row: int) -> None:
    node, before, at = root, None, 0
    while True:
        if not key.startswith(node.path, at):
            same = _shared_length(node.path, key[at:at + len(node.path)])
            upper = RadixNode(node.path[:same], [])
            upper.put(node.path[same], node)
            node.path = node.path[same + 1:]
            before.put(key[at - 1], upper)
            node = upper
        at += len(node.path)
        if at == len(key):
            node.rows.append(row)
            return
        below = node.child(key[at])
        if below is None:
            node.put(key[at], RadixNode(key[at + 1:], [row]))
            return
        node, before, at = below, node, at + 1


class _Part:
    """What is known of the conversations below a place in the tree, up to the next whole turn."""

    __slots__ = ("n", "conv", "first", "last", "below", "kids", "leaves", "saved")

    def __init__(self):
        self.n, self.conv, self.first, self.last = 0, None, None, None
        self.below, self.kids, self.leaves, self.saved = [], 0, 0, 0

    def add(self, other: _Part) -> None:
        self.n += other.n
        self.conv = other.conv if self.conv is None else min(self.conv, other.conv)
        self.first = other.first if self.first is None else min(self.first, other.first)
        self.last = other.last if self.last is None else max(self.last, other.last)
        self.below += other.below
        self.kids, self.leaves, self.saved = self.kids + other.kids, self.leaves + other.leaves, self.saved + other.saved


def _prefix_names(key: bytes) -> list[bytes]:
    """A name for every prefix of whole turns."""
    running, names = hashlib.sha256(), []
    for at in range(0, len(key) + 1, TURN_BYTES):
        running.update(key[max(at - TURN_BYTES, 0):at])
        names.append(running.digest()[:TURN_BYTES])
    return names


def chunk_nodes(keys: list[bytes], convs: list[int], lengths: list[list[int]]) -> list[dict]:
    """Trie nodes of sorted ``keys``; those named by ``prefix`` may go on in other chunks."""
    root = RadixNode(b"", [])
    for row, key in enumerate(keys):
        insert(root, key, row)
    first_names, last_names, end = _prefix_names(keys[0]), _prefix_names(keys[-1]), len(keys) - 1
    out: list[dict] = []

    def emit(part: _Part, depth: int, rows: list[int]) -> _Part:
        ends = ",".join(map(str, sorted(convs[r] for r in rows)))
        names = first_names if part.first == 0 else last_names if part.last == end else None
        length = lengths[part.first][depth - 1] if depth else 0
        node = {"conv_id": part.conv, "depth": depth, "n_convs": part.n, "n_children": part.kids, "n_leaves": part.leaves, "saved_tokens": part.saved}
        up = _Part()
        up.n, up.conv, up.first, up.last, up.below = part.n, part.conv, part.first, part.last, [len(out)]
        for k in part.below:
            if names:
                out[k]["parent"] = names[depth]
            else:
                out[k]["parent_conv_id"] = part.conv
        if names:
            node |= {"prefix": names[depth], "parent": names[depth - 1] if depth else None, "length": length, "ends": ends or None}
            up.below = []
        else:
            up.kids, up.leaves, up.saved = 1, part.leaves or 1, part.saved + (part.n - 1) * length
            node |= {"n_leaves": up.leaves, "saved_tokens": up.saved, "ends_sha256": hashlib.sha256(ends.encode()).hexdigest()}
        out.append(node)
        return up

    # Children before their parents, without recursion: conversations may be long.
    stack, done = [(root, 0, False)], {}
    while stack:
        node, start, ready = stack.pop()
        depth = start + len(node.path)
        branches = node.branches()
        if not ready:
            stack.append((node, start, True))
            stack += [(c, depth + 1, False) for c in branches]
            continue
        part, rows = _Part(), node.rows
        for c in branches:
            part.add(done.pop(id(c)))
        if rows:
            here = _Part()
            here.n, here.conv, here.first, here.last = len(rows), min(convs[r] for r in rows), rows[0], rows[-1]
            part.add(here)
        # Whole turns that end on the way up to the branch above; the root's own place is 0.
        low = start if node is not root else 0
        for at in range(depth - depth % TURN_BYTES, low - 1, -TURN_BYTES):
            part = emit(part, at // TURN_BYTES, rows if at == depth else [])
        done[id(node)] = part
    return out


def _local_trees(batches: Iterator[pa.RecordBatch], chunk_rows: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c.split()[0], {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]]) for c in _LOCAL.split(", ")])

    def build() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(chunk_nodes(keys, convs, lengths), schema)

    keys, convs, lengths, size = [], [], [], 0
    for b in batches:
        for key, conv, length in zip(*(c.to_pylist() for c in b.columns)):
            if keys and (len(keys) == chunk_rows or size + len(key) > CHUNK_BYTES):
                yield build()
                keys, convs, lengths, size = [], [], [], 0
            keys.append(key)
            convs.append(conv)
            lengths.append(length)
            size += len(key)
    if keys:
        yield build()


def _digests_of_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of comma-joined lists whose parts come one after the other."""
    name, running = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"prefix": pa.array([name], pa.binary()), "ends_sha256": [running.hexdigest()]})

    for b in batches:
        for prefix, part in zip(b.column("prefix").to_pylist(), b.column("ends").to_pylist()):
            if prefix == name:
                running.update(b",")
            else:
                if name is not None:
                    yield result()
                name, running = prefix, hashlib.sha256()
            running.update(part.encode())
    if name is not None:
        yield result()


def _with_descendants(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """``prefix`` with ``n_leaves`` and ``saved_tokens`` summed over all nodes below, its own included.

    Each step doubles the distance that sums have come up, so the number of steps grows with
    the logarithm of the depth.
    """
    state, step = scratch.save(nodes.select("prefix", F.col("parent").alias("up"), "n_leaves", "saved_tokens"), "sums-0"), 0
    while not state.where("up is not null").isEmpty():
        gained = state.where("up is not null").groupBy(F.col("up").alias("prefix")).agg(F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s"))
        above = state.select(F.col("prefix").alias("up"), F.col("up").alias("next"))
        summed = state.join(small_side(above), "up", "left").join(gained, "prefix", "left").select(
            "prefix", F.col("next").alias("up"), (F.col("n_leaves") + F.coalesce("l", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("s", F.lit(0))).alias("saved_tokens"))
        step += 1
        state = scratch.save(summed, f"sums-{step}")
    return state.drop("up")


def prefix_trie(conversations: DataFrame, chunk_rows: int = 10_000) -> DataFrame:
    """Every distinct beginning of ``conversations``, from the empty one on.

    ``conversations`` has ``conv_id`` and ``turns``, an array of (``role``, ``text``). Nulls
    in turns read as empty text, null ``turns`` as none. Each row is a conversation of its
    own, also where ``conv_id`` repeats; rows without ``conv_id`` and other columns are left out.

    A node stands for the conversations that start with the same ``depth`` turns. Returns
    ``conv_id`` (the smallest of them), ``depth``, ``parent_conv_id`` (the parent's
    ``conv_id``, null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children in its subtree, itself included), ``saved_tokens`` (code points of turns that
    need no second copy, over its subtree) and ``ends_sha256`` (digest of the sorted,
    comma-joined ``conv_id`` of conversations that end here). No conversations, no nodes.
    One tree holds at most ``chunk_rows`` conversations, which changes no result.
    """
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    turn_id = lambda t: F.substring(F.sha2(F.concat(F.char_length(role(t)).cast("string"), F.lit(":"), role(t), text(t)), 256), 1, 2 * TURN_BYTES)
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    keys = conversations.where("conv_id is not null").select(
        F.unhex(F.array_join(F.transform(turns, turn_id), "")).alias("key"), "conv_id", F.transform(turns, lambda t: F.char_length(text(t))).alias("lengths"))
    with Scratch(conversations.sparkSession) as scratch:
        keys = scratch.save(keys, "keys")
        ranges = keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
        local = scratch.save(ranges.mapInArrow(lambda batches: _local_trees(batches, chunk_rows), _LOCAL), "chunks")
        whole, cut = local.where("prefix is null"), local.where("prefix is not null")

        # Prefixes that chunks have in common: first their own figures, then those of their subtrees.
        merged = cut.groupBy("prefix").agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("length").alias("length"), *(F.sum(c).alias(c) for c in _SUMS))
        merged = scratch.save(merged, "merged")
        kids = merged.groupBy(F.col("parent").alias("prefix")).agg(F.count(F.lit(1)).alias("more"))
        own = merged.join(kids, "prefix", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
        own = scratch.save(own.withColumns({
            "n_leaves": F.col("n_leaves") + (F.col("n_children") == 0).cast("long"),
            "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("length"),
        }), "own")
        lists = cut.where("ends is not null").select("prefix", "ends", F.split_part("ends", F.lit(","), F.lit(1)).cast("long").alias("at"))
        lists = lists.repartition("prefix").sortWithinPartitions("prefix", "at").select("prefix", "ends").mapInArrow(_digests_of_lists, "prefix binary, ends_sha256 string")
        names = small_side(merged.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("above")))
        shared = own.drop("n_leaves", "saved_tokens").join(_with_descendants(own, scratch), "prefix").join(lists, "prefix", "left")
        shared = shared.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).withColumn("parent_conv_id", F.lit(None).cast("long"))
        columns = [*(c.split()[0] for c in _NODE.split(", ")), "ends_sha256"]
        nodes = whole.select(*columns, "parent").unionByName(shared.select(*columns, "parent")).join(names, "parent", "left")
        return scratch.keep(nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*columns), "trie")


def gather_turns(turns: DataFrame) -> DataFrame:
    """Conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn`` (null first), then role and text; repeated rows stay.
    """
    empty = F.lit("")
    row = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    ordered = F.sort_array(F.collect_list(row))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
