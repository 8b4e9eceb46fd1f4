"""Aligned tokens equal those of the plain tokenizers, compared byte by byte."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scorewise.llm import alignment, queries

PATHS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def plain_alignment(texts: dict[int, str | None]) -> dict[int, tuple]:
    a, b = Tokenizer.from_file(queries.tokenizer_file(PATHS[0])), SentencePieceProcessor(model_file=queries.tokenizer_file(PATHS[1]))
    a.encode_special_tokens = True
    byte = {}
    for i in range(256):  # every byte's own token, found through texts that hold it
        byte[i] = chr(i) if 33 <= i <= 126 or 161 <= i <= 172 or 174 <= i <= 255 else None
    spare = iter(range(256, 400))
    back = {(byte[i] or chr(next(spare))): i for i in range(256)}
    held, links, groups = Counter(), {}, {}
    for key, text in texts.items():
        links[key], groups[key] = Counter(), None
        if not text:
            continue
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text))
        said = ([bytes(back[c] for c in a.id_to_token(i)) for i in ids[0]],
                [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids[1] for p in [b.id_to_piece(i)]])
        if any(b"".join(x) != (" " + text).encode() for x in said):
            continue
        ends = [np.cumsum([len(t) for t in x]).tolist() for x in said]
        found, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            part = [k for k in range(i, len(ids[0])) if ends[0][k] <= end], [k for k in range(j, len(ids[1])) if ends[1][k] <= end]
            found.append(tuple([ids[s][k] for k in part[s]] for s in (0, 1)))
            for x in part[0]:
                for y in part[1]:
                    if max(ends[0][x] - len(said[0][x]), ends[1][y] - len(said[1][y])) < min(ends[0][x], ends[1][y]):
                        links[key][ids[0][x], ids[1][y]] += 1
            i, j = part[0][-1] + 1, part[1][-1] + 1
        groups[key] = (*map(len, ids), found)
        held.update(links[key].keys())
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    out = {}
    for key in texts:
        if groups[key] is None:
            out[key] = (0, 0, 0, 0, 0, 0, "", "")
            continue
        n_a, n_b, found = groups[key]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in found)
        best = sum(n for link, n in links[key].items() if held[link] == highest[link[0]])
        out[key] = (n_a, n_b, len(found), sum(links[key].values()), best, sum(n * held[k] for k, n in links[key].items()),
                    hashlib.sha256(text.encode()).hexdigest(), text)
    return out


COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups")


def test_documents_and_odd_texts(spark, sf001):
    docs = {r.doc_id: r.text for r in queries.table(spark, sf001, "documents").collect() if len(r.text or "") < 5000}
    # Made-up texts: control strings, odd spaces, symbols that one tokenizer rewrites.
    odd = [None, "", " ", "a", "  a  b ", "\n\nx \n y\n", "<|endoftext|> <s> </s> <unk>", "a▁b", "été 東京 🙂🙂", "tab\there\r\n", "x" * 700, "\x00\x01", "don't 'tis I'm",
           "same words same words", "same words same words", "1234567 890", "ﬁ é   　z", "a  b", "word next .,;|"]
    docs |= {10**6 + k: t for k, t in enumerate(odd)}
    df = spark.createDataFrame([(k, t, "x") for k, t in docs.items()], "doc_id bigint, text string, groups string").repartition(3)
    rows = alignment.align_tokenizers(df, *map(queries.tokenizer_file, PATHS)).collect()
    assert len(rows) == len(docs)
    want = plain_alignment(docs)
    for r in rows:
        assert tuple(r[c] for c in COLUMNS) == want[r.doc_id], (r.doc_id, docs[r.doc_id])


def test_gallop_counts_smaller_values():
    rng = np.random.default_rng(0)
    for n, m in ((0, 5), (5, 0), (3000, 20_000), (3000, 3000), (1, 100_000)):
        short, long = np.sort(rng.integers(0, 50_000, n)), np.sort(rng.integers(0, 50_000, m))
        assert (alignment.gallop(short, long) == np.searchsorted(long, short)).all()


def test_no_documents_and_repeated_ones(spark):
    df = spark.createDataFrame([(1, "two of these"), (1, "two of these"), (None, "two of these")], "doc_id bigint, text string")
    rows = alignment.align_tokenizers(df, *map(queries.tokenizer_file, PATHS), keep_groups=False).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "1", "None"] and len({tuple(r)[1:] for r in rows}) == 1
    assert rows[0].count_sum == 3 * rows[0].n_links and "groups" not in rows[0]
    assert alignment.align_tokenizers(df.limit(0), *map(queries.tokenizer_file, PATHS)).count() == 0
