"""How the tokens of two tokenizers cover the same text.

Both tokenizations of a text are lists of byte offsets where tokens end. The shorter list
drives the search for common ends: from where the last search stopped, steps of growing
length find a stretch of the longer list that reaches far enough, and a binary search
finds the places inside it. Common ends cut both token sequences into groups. The same
places, as ranks in the other list, say which tokens overlap.

Links between overlapping tokens are counted over all texts, once per text that holds
them. Texts gather their links in blocks, so only each block's distinct links meet the table of counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewise.llm import blocks
from scorewise.llm.tokens import WordEncoder, _has_odd_space
from scorewise.sources.scratch import Scratch

#: Values that one search places in the longer list, and bytes of text handled at once.
STRIDE, TEXT_BYTES = 512, 1 << 20
#: Words whose ids one worker remembers; it starts anew beyond them, which changes no result.
_CACHED_WORDS = 300_000
_PAIRS: dict[tuple[str, str], "Tokenizers"] = {}


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of the ascending ``short``, how many values of the ascending ``long`` are smaller."""
    out, low = np.empty(len(short), np.int64), 0
    for at in range(0, len(short), STRIDE):
        values, step = short[at:at + STRIDE], STRIDE
        while low + step < len(long) and long[low + step] < values[-1]:
            step *= 2
        found = np.searchsorted(long[low:low + step + 1], values) + low
        out[at:at + STRIDE] = found
        low = int(found[-1])
    return out


def _overlaps(ends: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Common ends of two token lists over the same bytes, and the links of their tokens.

    ``ends`` is the shorter list. Returns which of its tokens end together with one of
    ``other``, and for each link the token of ``ends`` and that of ``other``.
    """
    last = gallop(ends, other)  # the token that covers the last byte
    common = other[last] == ends
    first = np.concatenate([[0], (last + common)[:-1]])
    times = last - first + 1
    link = np.repeat(np.arange(len(ends)), times)
    return common, link, np.arange(len(link)) - np.repeat(np.cumsum(times) - times - first, times)


class Tokenizers:
    """A byte-level BPE (A) and a sentencepiece model (B) that read a text after one space.

    Both start a new token at a single space between other characters, so words are encoded once and remembered.
    """

    def __init__(self, path_a: str, path_b: str):
        import sentencepiece
        from tokenizers.pre_tokenizers import ByteLevel

        self.a = WordEncoder(path_a)
        self.a.tokenizer.encode_special_tokens = True
        # The alphabet holds a character for every byte: printable Latin-1 ones stand for themselves, the rest follow in order.
        alphabet = set(ByteLevel.alphabet())
        own = [b for b in range(256) if chr(b) in alphabet]
        letters = {chr(b): b for b in own} | dict(zip(sorted(alphabet - {chr(b) for b in own}), [b for b in range(256) if b not in own]))
        self.bytes_a = [b""] * self.a.tokenizer.get_vocab_size()
        for token, i in self.a.tokenizer.get_vocab().items():
            self.bytes_a[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.by_word = not any("▁" in n.lstrip("▁") for n in names)
        self.known: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})
        self.sizes = [np.array([len(x) for x in t]) for t in (self.bytes_a, self.bytes_b)]
        top = max(len(self.bytes_a), len(self.bytes_b))
        self.names = [sign + str(i) for sign in ",;|" for i in range(top)]  # a token's number after the sign before it
        self.top = top

    def _by_word(self, text: str, side: int) -> bytes:
        """Ids of a text's words put together, new words encoded first."""
        words, known = text.split(" "), self.known[side]
        if len(known) > _CACHED_WORDS:
            known.clear()
            self.a.pieces.clear()
        new = [w for w in set(words) if w not in known]
        if side:
            known.update((w, np.array(ids, "<u4").tobytes()) for w, ids in zip(new, self.b.encode(new, num_threads=1)))
        else:
            known.update(zip(new, self.a._words([" " + w for w in new])))
        return b"".join(map(known.__getitem__, words))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Token ids of both, or None where one of them doesn't keep the text's bytes."""
        if not text:
            return None
        whole = text[0].isspace() or _has_odd_space(text)
        a = self.a._whole(" " + text) if whole else self._by_word(text, 0)
        b = np.array(self.b.encode(text, num_threads=1), "<u4").tobytes() if whole or not self.by_word else self._by_word(text, 1)
        a, b = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
        said = b" " + text.encode()
        if b"".join(map(self.bytes_a.__getitem__, a.tolist())) != said or b"".join(map(self.bytes_b.__getitem__, b.tolist())) != said:
            return None
        return a, b


def tokenizers(path_a: str, path_b: str) -> Tokenizers:
    """This worker's pair of tokenizers."""
    if (path_a, path_b) not in _PAIRS:
        _PAIRS[path_a, path_b] = Tokenizers(path_a, path_b)
    return _PAIRS[path_a, path_b]


def align(pair: Tokenizers, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[str, int, int, np.ndarray, np.ndarray]]:
    """Groups and links of texts given by their token ids.

    Yields per text its groups written as ``a1,a2|b1;a3|b2,b3``, their number, the number of
    links, the distinct links in ascending order (A id times the size of B, plus B id) and how often each occurs.
    """
    # All texts in one pass: each ends with a common end, so nothing crosses from one to the next.
    a, b = (np.concatenate(x) for x in zip(*texts))
    ends_a, ends_b = np.cumsum(pair.sizes[0][a]), np.cumsum(pair.sizes[1][b])
    if len(a) <= len(b):
        common_a, link_a, link_b = _overlaps(ends_a, ends_b)
        common_b = np.zeros(len(b), bool)
        common_b[gallop(ends_a[common_a], ends_b)] = True
    else:
        common_b, link_b, link_a = _overlaps(ends_b, ends_a)
        common_a = np.zeros(len(a), bool)
        common_a[gallop(ends_b[common_b], ends_a)] = True

    # Tokens in written order: of each group first A's, then B's.
    group_a, group_b = (np.cumsum(c) - c for c in (common_a, common_b))
    first_a, first_b = (np.concatenate([[True], c[:-1]]) for c in (common_a, common_b))
    start_a, start_b = np.flatnonzero(first_a), np.flatnonzero(np.append(first_b, True))
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + start_b[group_a]] = a + first_a * pair.top
    written[np.arange(len(b)) + np.append(start_a, len(a))[group_b + 1]] = b + first_b * (2 * pair.top)
    names = list(map(pair.names.__getitem__, written.tolist()))

    cut_a, cut_b = (np.cumsum([0] + [len(t[k]) for t in texts]) for k in (0, 1))
    text = np.searchsorted(cut_a, link_a, "right") - 1
    kinds = len(pair.bytes_a) * len(pair.bytes_b)
    links, times = np.unique(text * kinds + a[link_a].astype(np.int64) * len(pair.bytes_b) + b[link_b], return_counts=True)
    cut = np.searchsorted(links, np.arange(len(texts) + 1) * kinds)
    n_groups = np.diff(np.concatenate([[0], np.cumsum(common_a)])[cut_a])
    n_links = np.bincount(text, minlength=len(texts))
    for k in range(len(texts)):
        groups = "".join(names[cut_a[k] + cut_b[k]:cut_a[k + 1] + cut_b[k + 1]])[1:]
        yield groups, int(n_groups[k]), int(n_links[k]), links[cut[k]:cut[k + 1]] - k * kinds, times[cut[k]:cut[k + 1]]


_DOC = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
_TYPES = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary(), "int": pa.int32()}


def _link_blocks(batches: Iterator[pa.RecordBatch], path_a: str, path_b: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Blocks of documents (``doc_id``, ``text``) with their distinct links."""
    pair, ids = tokenizers(path_a, path_b), blocks.block_ids()
    keep = "groups" in schema.names
    done, links, size = [], [], 0  # of the block
    waiting, texts, length = [], [], 0  # not aligned yet

    def settle():
        nonlocal size
        aligned = align(pair, texts) if texts else iter(())
        for doc_id, tokens in waiting:
            row = {"doc_id": doc_id, "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": ""} | ({"groups": ""} if keep else {})
            found = (np.zeros(0, np.int64),) * 2
            if tokens:
                groups, n_groups, n_links, *found = next(aligned)
                row |= {"n_a": len(tokens[0]), "n_b": len(tokens[1]), "n_groups": n_groups, "n_links": n_links,
                        "groups_sha256": hashlib.sha256(groups.encode()).hexdigest()} | ({"groups": groups} if keep else {})
            done.append(row)
            links.append(found)
            size += len(found[0])

    def finish():
        codes, place, n = np.unique(np.concatenate([x[0] for x in links]), return_inverse=True, return_counts=True)
        at = np.cumsum([0] + [len(x[0]) for x in links])
        for k, row in enumerate(done):
            row["refs"] = blocks.pack_refs(place[at[k]:at[k + 1]], links[k][1])
        return blocks.block_rows(schema, next(ids), done, {"link": pa.array(codes), "n": pa.array(n)})

    for b in batches:
        for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
            tokens = pair.encode(text.as_py())
            waiting.append((doc_id, tokens))
            if tokens:
                texts.append(tokens)
                length += len(tokens[0]) + len(tokens[1])
            if length > TEXT_BYTES or len(waiting) > 20_000:
                settle()
                waiting, texts, length = [], [], 0
                if size > blocks.BLOCK_REFS or len(done) > 100_000:
                    yield from finish()
                    done, links, size = [], [], 0
    settle()
    if done:
        yield from finish()


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str, keep_groups: bool = True) -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and a sentencepiece model (B) in ``docs`` (``doc_id``, ``text``).

    Both read the text after one space, control strings as plain text. Texts that are null or
    empty, or whose bytes a tokenizer changes, have no tokens: their numbers are 0 and their
    groups empty. Each row is aligned on its own, also where ``doc_id`` is null or repeats; other columns are ignored.

    Returns ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups`` (stretches between common
    ends), ``n_links`` (pairs of overlapping tokens), ``n_best`` (links that no other of
    their A token beats in the number of documents with them), ``count_sum`` (these numbers
    added up), ``groups_sha256``, and with ``keep_groups`` the ``groups`` themselves, as
    ``a1,a2|b1;a3|b2,b3``.
    """
    with Scratch(docs.sparkSession) as scratch:
        doc = _DOC + (", groups string" if keep_groups else "")
        columns = f"block bigint, {doc}, refs binary, place int, link bigint, n bigint"
        schema = pa.schema([(c.split()[0], _TYPES[c.split()[1]]) for c in columns.split(", ")])
        saved = scratch.save(docs.select("doc_id", "text").mapInArrow(lambda batches: _link_blocks(batches, path_a, path_b, schema), columns), "blocks")
        width = len(tokenizers(path_a, path_b).bytes_b)
        counts = saved.where("place is not null").groupBy("link").agg(F.sum("n").alias("count"))
        counts = scratch.save(counts.withColumn("a", F.expr(f"link div {width}")), "counts")
        highest = F.broadcast(counts.groupBy("a").agg(F.max("count").alias("highest")))  # at most one row per token of A
        rated = counts.join(highest, "a").select("link", "count", (F.col("count") == F.col("highest")).alias("best"))
        names = [c.split()[0] for c in doc.split(", ")]

        def add_up(docs: pa.Table, found: pa.Table) -> pa.Table:
            value = np.zeros((2, (pc.max(found["place"]).as_py() or 0) + 1), np.int64)
            value[:, found["place"].to_numpy()] = found["best"].to_numpy(), found["count"].to_numpy()
            sums = []
            for refs in docs["refs"].to_pylist():
                places, times = blocks.unpack_refs(refs)
                sums.append(value[:, places] @ times)
            best, count = np.array(sums).T
            return docs.select(names).append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(count))

        return scratch.keep(blocks.look_up(saved, "link", rated, [*names, "refs"], add_up, f"{doc}, n_best bigint, count_sum bigint"), "aligned")
