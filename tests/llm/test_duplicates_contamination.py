"""Near duplicates and benchmark contamination against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from scorewise.llm import contamination, near_duplicates, queries
from scorewise.llm.near_duplicates import shingles, sketch


def _shingle_set(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(texts):
    sets, parent = {k: _shingle_set(t) for k, t in texts.items()}, {k: k for k in texts}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {k: (len(sets[k]), root(k), root(k) == k) for k in texts}


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(3)
    for n in (1, 3, 40, 3000):
        a = rng.integers(0, 2**63, n).astype(np.uint64)
        b = np.concatenate([a[: -(-n * 3 // 4)], rng.integers(0, 2**63, n // 4).astype(np.uint64)])
        want = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert sketch(a).max() < np.iinfo(np.uint64).max
        assert abs((sketch(a) == sketch(b)).mean() - want) < 0.1


def test_near_duplicates_of_the_table(spark, odd_dir):
    texts = {r.doc_id: r.text for r in queries.table(spark, odd_dir, "documents").collect()}
    got = {r.doc_id: tuple(r)[1:4] for r in queries.near_duplicate_documents(spark, odd_dir).collect()}
    assert got == _components(texts)


def test_large_groups_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 3)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]

    def edited(k):
        out = list(words)
        for i in rng.sample(range(60), k):
            out[i] = f"x{rng.random()}"
        return " ".join(out)

    texts = dict(enumerate([None, "", " \n", "a", "A", "a b c d", "a  b\tc D", *(edited(rng.randint(0, 3)) for _ in range(90))], 10))
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id bigint, text string, component_id int")
    got = {r.doc_id: tuple(r)[1:4] for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == _components(texts)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def _contamination(docs, items):
    split = lambda t: [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
    windows = {}
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    out = {}
    for doc, text in docs:
        w, hit, found = split(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if (key := tuple(w[i:i + n])) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[key]
        out[doc] = (len(w), len(hit), len(found), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(w))
    return out


@pytest.mark.parametrize("folder", ["odd_dir", "sf01"])
def test_contamination_of_the_table(spark, folder, request):
    data = request.getfixturevalue(folder)
    docs, items = queries.table(spark, data, "documents"), queries.table(spark, data, "benchmark")
    got = {r.doc_id: tuple(r)[1:] for r in contamination.contamination(docs, items).collect()}
    want = _contamination([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert got == want and any(x[4] for x in want.values())


def test_contamination_of_odd_rows(spark):
    rng = random.Random(7)
    word = lambda: rng.choice(["a", "B", "É", "é", "İx", "12"])
    text = lambda n: "".join(word() + rng.choice([" ", ", ", "\n", " - "]) for _ in range(n))
    items = [(k, text(n)) for k, n in enumerate([0, 1, 3, 3, 12, 13, 14, 30])] + [(50, None), (51, "the " * 20), (51, "the " * 20)]
    docs = [(k, text(rng.randint(0, 60))) for k in range(60)] + [(100, None), (101, "the " * 50), (102, "x " + items[6][1] + items[7][1] + " y"), (103, "!!")]
    frame = spark.createDataFrame([(*d, "z") for d in docs], "doc_id bigint, text string, item_id string")
    bench = spark.createDataFrame([(*d, 1) for d in items] + [(None, "a b", 1)], "item_id bigint, text string, doc_id int")
    got = {r.doc_id: tuple(r)[1:] for r in contamination.contamination(frame, bench).collect()}
    assert got == _contamination(docs, items)
    clean = contamination.remove_contaminated(frame, bench)
    assert clean.columns == frame.columns and {r.doc_id for r in clean.collect()} == {k for k, v in got.items() if not v[4]}
    assert contamination.contamination(frame.limit(0), bench).count() == 0
    assert not contamination.contamination(frame, bench.limit(0)).where("n_hit > 0").count()
