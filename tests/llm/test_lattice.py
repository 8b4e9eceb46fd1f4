"""The lattice sums over all ways to cut a word; texts are scored by what training showed."""

from __future__ import annotations

import math
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewise.llm import lattice, queries


@pytest.fixture(scope="module")
def pieces():
    return lattice.read_pieces(queries.tokenizer_file("piece_bpe_32k.model"))


def _weights(pieces) -> dict[bytes, float]:
    """Each piece's text and probability, read back from the tree."""
    names, out = {0: b""}, {}
    for step, to in zip(pieces.step.tolist(), pieces.to.tolist()):  # parents have smaller numbers
        names[to] = (step >> 8, step & 255)
    spell = cache(lambda s: b"" if s == 0 else spell(names[s][0]) + bytes([names[s][1]]))
    for state, piece in enumerate(pieces.piece.tolist()):
        if piece >= 0:
            out[spell(state)] = math.exp(pieces.weight[piece])
    return out


def _cuts(word: bytes):
    if not word:
        yield ()
    for k in range(1, len(word) + 1):
        for rest in _cuts(word[k:]):
            yield (word[:k], *rest)


def test_sum_and_expected_counts_over_all_cuts(pieces):
    weight, stop = _weights(pieces), math.exp(pieces.weight[-1])
    words = [b"the", b"there", b"\xc3\xa9t\xc3\xa9", b"xq#", b"a", b"\x00\xff", b"the"]
    counts = 0.0
    for word, got in zip(words, lattice.word_log_probabilities(words, pieces)):
        found = [(c, math.prod(weight.get(p, 0) for p in c)) for c in _cuts(b" " + word)]
        total = sum(p for _, p in found)
        assert math.isclose(math.log(total * stop), got, rel_tol=1e-9)
        counts += sum(len(c) * p for c, p in found) / total + 1
    assert math.isclose(lattice.expected_counts(words, pieces).sum(), counts, rel_tol=1e-9)
    opens = pieces.opens
    assert math.isclose(np.exp(pieces.weight[opens]).sum(), 1) and math.isclose(np.exp(pieces.weight[~opens]).sum(), 1)


def test_held_out_texts_are_likelier_than_under_words_alone(spark, sf01):
    rows = queries.document_likelihoods(spark, sf01).collect()
    docs = {r.doc_id: (r.text or "").encode().lower().split() for r in queries.table(spark, sf01, "documents").collect()}
    counts = Counter()
    for r in rows:
        if not r.held_out:
            counts.update([*docs[r.doc_id], None])
    total = sum(counts.values())
    assert len(rows) == len(docs) and {r.train_tokens for r in rows} == {total}
    for r in rows:
        tokens = [*docs[r.doc_id], None]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(t in counts for t in tokens))
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and -math.inf < r.score < 0
    known = [r for r in rows if r.held_out and r.n_known == r.n_tokens]
    assert known and sum(r.score for r in known) > sum(r.base_score for r in known)


def test_odd_rows(spark):
    rows = [(k, t, "x") for k, t in enumerate([None, "", " \n", "the cat", "the cat", "THE\x00cat \x1c", "x" * 3000, "plain words " * 20_000])] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, block string")
    vocabulary = queries.tokenizer_file("piece_bpe_32k.model")
    got = {r.doc_id: r for r in lattice.score_texts(docs, F.col("doc_id") < 6, vocabulary, F.col("block"), 1).collect()}
    assert len(got) == len(rows) and all(-math.inf < r.score < 0 for r in got.values())
    assert [got[k].n_tokens for k in range(6)] == [1, 1, 1, 3, 3, 3] and got[4].score == got[3].score
    assert got[3].train_tokens == 6 + 6 and got[None].n_known == 1
    untaught = lattice.score_texts(docs, F.lit(False), vocabulary).collect()
    assert {r.train_tokens for r in untaught} == {0} and {r.base_score for r in untaught if r.n_tokens == 1} == {0.0}
    assert lattice.score_texts(docs.limit(0), F.lit(True), vocabulary).count() == 0
