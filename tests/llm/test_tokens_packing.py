"""Token ids, packing and token files against direct encodings."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from scorewise.llm import packing, queries, token_files
from scorewise.llm.tokens import WordEncoder
from scorewise.sources.scratch import Scratch

SCHEMA = "doc_id bigint, text string, length bigint, start string"
TEXTS = [
    None, "", " ", "a", "two  spaces", " lead", "tail ", "a \n b", "it's 12 o'clock, don't", "Ünïcode  ß é x", "x́ ́y ΣΑΣ ",
    "end<|endoftext|> of <|startoftext|>text", "tabs\t and\r\nlines", "word " * 3000, "word " * 3000, "漢字 かな 🙂 🙂🙂",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_equals_the_tokenizer(name):
    enc, rng = WordEncoder(queries.tokenizer_file(name)), random.Random(1)
    parts = [" ", " ", " ", "\n", "\t", "a", "Word", "'s", "12", ",", "é", "́", "Σ", " ", " ", "\x1c", "<|endoftext|>", "🙂", "--"]
    texts = [t for t in TEXTS if t] + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(4000)]
    for text in texts:
        want = enc.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(enc.encode(text), "<u4").tolist() == want, repr(text)


def test_plan_fits_and_is_dense():
    rng = random.Random(2)
    for capacity in (1, 7, 30, 256):
        counts = {k: rng.randint(0, 40) for k in range(1, capacity + 1)}
        plan, used = packing.plan_sequences(counts, capacity), defaultdict(int)
        for n, inside in plan:
            assert n > 0 and sum(k * each for k, each in inside) <= capacity
            for k, each in inside:
                used[k] += n * each
        assert used == {k: n for k, n in counts.items() if n}
        bound = max(-(-sum(k * n for k, n in counts.items()) // capacity), sum(n for k, n in counts.items() if 2 * k > capacity))
        assert sum(n for n, _ in plan) <= bound * (1.03 if capacity > 100 else 11 / 9) + 1


def _check_packing(rows, texts, capacity, path):
    enc, by_sequence, by_doc = WordEncoder(path), defaultdict(list), defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append(r)
    for places in by_sequence.values():
        at = 0
        for offset, n in sorted(places):
            assert offset == at
            at += n
        assert at <= capacity
    assert by_doc.keys() == texts.keys()
    for doc, pieces in by_doc.items():
        ids = (enc.encode(texts[doc]) if texts[doc] else b"") + bytes(4)
        at = 0
        for k, r in enumerate(sorted(pieces, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at) and (k == 0 or r.length == capacity)
            assert r.ids_crc32 == zlib.crc32(ids[4 * at:4 * (at + r.length)])
            at += r.length
        assert at == len(ids) // 4 and len(pieces) == -(-at // capacity)


def test_packing_places_every_piece(spark):
    path, texts = queries.tokenizer_file("byte_bpe_50k.json"), dict(enumerate(TEXTS))
    docs = spark.createDataFrame([(k, t, 5, "x") for k, t in texts.items()], SCHEMA).repartition(3)
    packed = packing.pack_documents(docs, path, 64)
    _check_packing(packed.collect(), texts, 64, path)
    whole = packing.packed_sequences(packed).collect()
    assert sum(r.n_tokens for r in whole) == sum(len(r.ids) // 4 for r in whole) == sum(r.length for r in packed.collect())
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_packing_of_the_table(spark, odd_dir):
    texts = {r.doc_id: r.text for r in queries.table(spark, odd_dir, "documents").collect()}
    _check_packing(queries.packed_documents(spark, odd_dir).collect(), texts, 2048, queries.tokenizer_file("byte_bpe_50k.json"))


@pytest.mark.parametrize("n", [1, 7, 512, 513, 5000])
def test_block_codes_round_trip(n):
    ids = np.random.default_rng(n).choice([0, 1, 255, 256, 49_407, 65_535, 65_536, 2**32 - 1], n).astype(np.uint32)
    chunks, more, ranks = token_files.encode_block(ids)
    assert (token_files.decode_block(chunks, more) == ids).all()
    assert all(token_files.token_at(chunks, more, ranks, i) == ids[i] for i in range(0, n, 1 + n // 700))


def test_token_files_round_trip(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 2000)
    path, out = queries.tokenizer_file("word_bpe_49k.json"), f"{Scratch(spark).path}/tokens"
    docs = queries.table(spark, odd_dir, "documents")
    token_files.write_token_files(docs, out, path, 1)
    enc, start = WordEncoder(path), 0
    got = token_files.read_token_files(spark, out).orderBy("doc_id").collect()
    want = docs.select("doc_id", "text").orderBy("doc_id").collect()
    assert len(got) == len(want)
    for r, d in zip(got, want):
        ids = (enc.encode(d.text) if d.text else b"") + (1).to_bytes(4, "little")
        assert (r.doc_id, r.start, r.n_tokens, r.ids, r.ids_crc32) == (d.doc_id, start, len(ids) // 4, ids, zlib.crc32(ids))
        start += r.n_tokens
    empty = f"{Scratch(spark).path}/tokens"
    token_files.write_token_files(docs.limit(0), empty, path, 1)
    assert token_files.read_token_files(spark, empty).count() == 0
