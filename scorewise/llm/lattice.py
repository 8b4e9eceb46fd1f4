"""Probabilities of texts under a unigram model of words and subword pieces.

The pieces come from an existing vocabulary. A word can be cut into them in many ways;
its probability as a piece sequence is the sum over all cuts, found by a forward recursion
in log space over the lattice of pieces. The vocabulary's scores give the pieces' first
weights, and expected counts over all cuts of all training words refine them.

A word seen in training is also a piece of its own: its count, less a discount, gives part
of its probability. The mass taken by the discount goes to the lattice of subword pieces,
so new words get a probability by what they are made of. Words are counted by kind of
training text, such as its language. A text's probability is summed over the kinds, each
giving that of the text's words and of the end after them; its own kind need not be known.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewise.llm import blocks
from scorewise.sources.scratch import Scratch

#: Rounds that refine the weights of pieces.
ROUNDS = 3
#: Kinds of training text that are told apart; rarer ones count as one more.
KINDS = 8


@dataclass
class Pieces:
    """Pieces as a tree of bytes: ``step`` holds sorted (state, byte) pairs and ``to`` where they lead.

    ``piece`` is the piece that ends in a state (-1: none); ``opens`` marks pieces that start a word.
    """

    step: np.ndarray
    to: np.ndarray
    piece: np.ndarray
    opens: np.ndarray
    weight: np.ndarray

    def cuts(self, chars: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """All pieces in equally long words: start, end, the words that hold one there, and which."""
        for start in range(chars.shape[1]):
            rows, state = np.arange(len(chars)), np.zeros(len(chars), np.int64)
            for end in range(start, chars.shape[1]):
                wanted = state << 8 | chars[rows, end]
                at = np.searchsorted(self.step, wanted)
                at[at == len(self.step)] = 0
                found = self.step[at] == wanted
                rows, state = rows[found], self.to[at[found]]
                if not len(rows):
                    break
                piece = self.piece[state]
                whole = piece >= 0
                yield start, end + 1, rows[whole], piece[whole]


def read_pieces(path: str) -> Pieces:
    """The pieces of a sentencepiece vocabulary, weighted by the order of their scores.

    Single bytes are always pieces, so every word can be cut.
    """
    import sentencepiece

    vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(vocabulary.get_piece_size()) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
    names = [vocabulary.id_to_piece(i).replace("▁", " ").encode() for i in sorted(ids, key=lambda i: -vocabulary.get_score(i))]
    names = list(dict.fromkeys([n for n in names if b" " not in n[1:]] + [bytes([b]) for b in range(256)]))
    tree, ends = {}, {}
    for k, name in enumerate(names):
        state = 0
        for b in name:
            state = tree.setdefault(state << 8 | b, len(tree) + 1)
        ends[state] = k
    step = np.array(sorted(tree), np.int64)
    piece = np.full(len(tree) + 1, -1, np.int64)
    piece[list(ends)] = list(ends.values())
    opens = np.array([n[:1] == b" " for n in names] + [False])  # the last one is the end of a word
    first = 1 / np.arange(2, len(opens) + 2)
    return Pieces(step, np.array([tree[s] for s in step.tolist()], np.int64), piece, opens, _normalised(first, opens))


def _normalised(counts: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Log probabilities: one piece that opens the word, then others until its end."""
    total = np.where(opens, counts[opens].sum(), counts[~opens].sum())
    return np.log(counts / total)


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of words of one length and their bytes, each word after a space."""
    lengths = np.array([len(w) for w in words])
    order = np.argsort(lengths, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for part in np.array_split(at, -(-len(at) * (int(lengths[at[0]]) + 1) // (1 << 21))):
            joined = b"".join([b" " + words[i] for i in part.tolist()])
            yield part, np.frombuffer(joined, np.uint8).reshape(len(part), -1)


def word_log_probabilities(words: list[bytes], pieces: Pieces) -> np.ndarray:
    """Natural log of each word's probability, summed over all ways to cut it."""
    out = np.zeros(len(words))
    for at, chars in _by_length(words) if words else ():
        forward = np.full((chars.shape[1] + 1, len(chars)), -np.inf)
        forward[0] = 0
        for start, end, rows, piece in pieces.cuts(chars):
            forward[end, rows] = np.logaddexp(forward[end, rows], forward[start, rows] + pieces.weight[piece])
        out[at] = forward[-1] + pieces.weight[-1]
    return out


def expected_counts(words: list[bytes], pieces: Pieces) -> np.ndarray:
    """How often each piece is expected in ``words``, over all ways to cut them."""
    counts = np.zeros(len(pieces.weight))
    for _, chars in _by_length(words) if words else ():
        cuts = list(pieces.cuts(chars))
        forward = np.full((chars.shape[1] + 1, len(chars)), -np.inf)
        backward = forward.copy()
        forward[0] = backward[-1] = 0
        for start, end, rows, piece in cuts:
            forward[end, rows] = np.logaddexp(forward[end, rows], forward[start, rows] + pieces.weight[piece])
        # Later starts first: what follows a cut is then complete.
        for start, end, rows, piece in reversed(cuts):
            rest = backward[end, rows] + pieces.weight[piece]
            counts += np.bincount(piece, np.exp(forward[start, rows] + rest - forward[-1, rows]), len(counts))
            backward[start, rows] = np.logaddexp(backward[start, rows], rest)
        counts[-1] += len(chars)
    return counts


def fit_pieces(words: DataFrame, pieces: Pieces, rounds: int = ROUNDS) -> Pieces:
    """Refine the weights on the distinct ``word`` values (binary), each counted once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((expected_counts(b.column(0).to_pylist(), pieces) for b in batches), np.zeros(len(pieces.weight)))
        yield pa.RecordBatch.from_pydict({"piece": np.flatnonzero(total), "n": total[total > 0]})

    for _ in range(rounds):
        found = words.select("word").mapInArrow(count, "piece bigint, n double").groupBy("piece").agg(F.sum("n")).collect()  # one row a piece
        counts = np.full(len(pieces.weight), 0.01)
        for piece, n in found:
            counts[piece] += n
        pieces = Pieces(pieces.step, pieces.to, pieces.piece, pieces.opens, _normalised(counts, pieces.opens))
    return pieces


def _word_blocks(batches: Iterator[pa.RecordBatch], kinds: int) -> Iterator[pa.RecordBatch]:
    """Blocks of documents (``doc_id``, ``text`` as bytes, ``kind`` if it trains) with each word's training count by kind."""
    ids, counted = blocks.block_ids(), [f"c{k}" for k in range(kinds)]
    schema = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("refs", pa.binary()),
                        ("place", pa.int32()), ("word", pa.binary()), *((c, pa.int64()) for c in counted)])

    def new():
        places = defaultdict()
        places.default_factory = places.__len__
        return places, [], [[] for _ in counted], 0

    def finish():
        keys = {"word": pa.array(list(places), pa.binary())}
        for c, seen in zip(counted, trained):
            at, times = (np.concatenate(x) for x in zip(*seen)) if seen else (np.zeros(0, np.int64), np.zeros(0))
            keys[c] = pa.array(np.bincount(at, times, len(places)).astype(np.int64))
        yield from blocks.block_rows(schema, next(ids), docs, keys)

    places, docs, trained, size = new()
    for b in batches:
        for doc_id, text, kind in zip(b.column(0).to_pylist(), b.column(1), b.column(2).to_pylist()):
            words = (text.as_py() or b"").lower().split()  # of bytes: A-Z and ASCII white space only
            found = np.unique(np.fromiter(map(places.__getitem__, words), np.int64, len(words)), return_counts=True)
            docs.append({"doc_id": doc_id, "n_tokens": len(words) + 1, "refs": blocks.pack_refs(*found)})
            if kind is not None:
                trained[kind].append(found)
            size += len(found[0])
            if size > blocks.BLOCK_REFS or len(places) > blocks.BLOCK_KEYS:
                yield from finish()
                places, docs, trained, size = new()
    if docs:
        yield from finish()


def _discount(once, twice):
    """What to take off every count, estimated from how many were 1 and how many 2."""
    return np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.99)


@dataclass
class WordModel:
    """Word probabilities by kind of text, completed by those of pieces.

    ``words`` holds the training words of each kind, ``discount`` what is taken off a count,
    ``rest`` the mass this leaves. That mass goes to words by the number of kinds that have
    them (``pairs`` in all), and, for the share ``new``, to pieces.
    """

    words: np.ndarray
    discount: np.ndarray
    rest: np.ndarray
    pairs: int
    pair_discount: float
    new: float

    @classmethod
    def fit(cls, counts: DataFrame, kinds: int) -> WordModel:
        """Sizes and discounts from the counts ``c0``, ``c1``... of each word."""
        columns = [F.col(f"c{k}") for k in range(kinds)]
        spread = sum(((c > 0).cast("int") for c in columns), F.lit(0))
        figures = [f for c in columns for f in (F.sum(c), F.count_if(c > 0), F.count_if(c == 1), F.count_if(c == 2))]
        found = counts.agg(*figures, F.count_if(spread > 0), F.count_if(spread == 1), F.count_if(spread == 2)).first()
        words, distinct, once, twice = np.array([x or 0 for x in found[:-3]], float).reshape(kinds, 4).T
        discount, pairs, pair_discount = _discount(once, twice), int(distinct.sum()), float(_discount(*found[-2:]))
        rest = np.where(words > 0, discount * distinct / np.maximum(words, 1), 1.0)
        return cls(words, discount, rest, pairs, pair_discount, pair_discount * found[-3] / pairs if pairs else 1.0)

    def log_probabilities(self, counts: np.ndarray, made: np.ndarray) -> np.ndarray:
        """Base-10 logarithms by kind (rows) for words with these counts and probabilities as pieces."""
        spread = np.maximum((counts > 0).sum(0) - self.pair_discount, 0) / max(self.pairs, 1)
        own = np.maximum(counts - self.discount[:, None], 0) / np.maximum(self.words, 1)[:, None]
        return np.log10(own + self.rest[:, None] * (spread + self.new * made))


def _kind_numbers(docs: DataFrame, trains: Column, kind: Column) -> tuple[Column, list[int]]:
    """The number of each training row's kind (null elsewhere), and how many rows each has."""
    taught = docs.select(trains.alias("trains"), kind.cast("string").alias("kind")).where("trains")
    found = taught.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    most = found.orderBy(F.desc("n"), "kind").limit(KINDS).collect()
    total = found.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    sizes = [r.n for r in most]
    number = F.lit(len(sizes))
    for k, r in enumerate(most):
        number = F.when(kind.cast("string").eqNullSafe(F.lit(r.kind)), k).otherwise(number)
    if total > sum(sizes) or not sizes:
        sizes.append(total - sum(sizes))
    return F.when(trains, number), sizes


def score_texts(docs: DataFrame, trains: Column, vocabulary: str, kind: Column | None = None, rounds: int = ROUNDS) -> DataFrame:
    """Log probability of every text of ``docs`` (``doc_id``, ``text``).

    The model learns from rows where ``trains`` holds (null: it doesn't), apart for the
    KINDS most frequent values of ``kind``, such as the language (null is a value). Words are
    runs without ASCII white space, A-Z in lower case; a null text has none. ``vocabulary``
    is a sentencepiece file. Repeated rows count and are scored each; other columns are ignored.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (a smoothed count of words, without kinds
    and pieces) and ``score``, both base-10 logarithms. Without training rows all words
    come from the vocabulary's own weights.
    """
    with Scratch(docs.sparkSession) as scratch:
        number, sizes = _kind_numbers(docs, trains, F.lit("") if kind is None else kind)
        texts, ends, counted = np.array(sizes, float), sum(sizes), [f"c{k}" for k in range(len(sizes))]
        schema = f"block bigint, doc_id bigint, n_tokens bigint, refs binary, place int, word binary, {', '.join(c + ' bigint' for c in counted)}"
        read = docs.select("doc_id", F.col("text").cast("binary").alias("text"), number.cast("int").alias("kind"))
        saved = scratch.save(read.mapInArrow(lambda batches: _word_blocks(batches, len(sizes)), schema), "blocks")
        counts = scratch.save(saved.where("place is not null").groupBy("word").agg(*(F.sum(c).alias(c) for c in counted)), "counts")
        model = WordModel.fit(counts, len(sizes))
        known = counts.where(sum((F.col(c) for c in counted), F.lit(0)) > 0)
        distinct = known.count()
        pieces = fit_pieces(known, read_pieces(vocabulary), rounds if distinct else 0)

        total = int(model.words.sum()) + ends
        smoothed = total + 0.1 * (distinct + (ends > 0) + 1)
        end = (texts + 0.5) / (model.words + texts + 1)
        share = np.log10((texts + 0.5) / (texts + 0.5).sum())

        def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                made = word_log_probabilities(b.column("word").to_pylist(), pieces)
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(made.astype(np.float32))], [*b.schema.names, "made"])

        def add_up(docs: pa.Table, found: pa.Table) -> pa.Table:
            size = (pc.max(found["place"]).as_py() or 0) + 1
            value, c = np.zeros((len(sizes) + 2, size)), np.array([found[c].to_numpy() for c in counted])
            made = np.exp(np.maximum(found["made"].to_numpy().astype(float), -600))
            value[:, found["place"].to_numpy()] = *(model.log_probabilities(c, made) + np.log10(1 - end)[:, None]), c.sum(0) > 0, np.log10((c.sum(0) + 0.1) / smoothed)
            sums = []
            for refs in docs["refs"].to_pylist():
                places, times = blocks.unpack_refs(refs)
                sums.append(value[:, places] @ times)
            *by_kind, n_known, base = np.array(sums).T
            by_kind = np.array(by_kind) + (share + np.log10(end))[:, None]
            best = by_kind.max(0)
            return pa.table({
                "doc_id": docs["doc_id"], "n_tokens": docs["n_tokens"], "n_known": n_known.astype(np.int64) + (ends > 0),
                "train_tokens": np.full(len(docs), total), "base_score": base + math.log10((ends + 0.1) / smoothed),
                "score": best + np.log10((10 ** (by_kind - best)).sum(0)),
            })

        rated = counts.mapInArrow(rate, f"word binary, {', '.join(c + ' bigint' for c in counted)}, made float")
        scored = blocks.look_up(saved, "word", rated, ["doc_id", "n_tokens", "refs"], add_up,
                                "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
        return scratch.keep(scored, "scores")
