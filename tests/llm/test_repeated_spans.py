"""Repeated spans against brute force over all 50-byte strings."""

from __future__ import annotations

import random

import pytest

from scorewise.llm import queries
from scorewise.llm.repeated_spans import remove_repeated_spans


def _brute(texts):
    first = {}
    data = {k: (t or "").encode() for k, t in texts.items()}
    for k in sorted(data):
        for i in range(len(data[k]) - 49):
            first.setdefault(data[k][i:i + 50], k)
    out = {}
    for k, d in data.items():
        gone = bytearray(len(d))
        for i in range(len(d) - 49):
            if first[d[i:i + 50]] < k:
                gone[i:i + 50] = b"\1" * 50
        out[k] = (len(d), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), bytes(c for c, g in zip(d, gone) if not g))
    return out


@pytest.mark.parametrize("folder", ["odd_dir", "sf001"])
def test_the_table(spark, folder, request):
    docs = queries.table(spark, request.getfixturevalue(folder), "documents").where("length(text) < 9000 or text is null")
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeated_spans(docs).collect()}
    assert got == _brute({r.doc_id: r.text for r in docs.collect()})


def test_odd_texts(spark):
    rng = random.Random(4)
    part = ["".join(rng.choices("abé ", k=n)) for n in (30, 49, 50, 51, 80, 200)]
    texts = {k: "".join(rng.choices(part, k=rng.randint(0, 5))) for k in range(60)}
    texts |= {100: None, 101: "x" * 49, 102: "x" * 50, 103: "x" * 300, 104: "ab" * 200, 105: "ab" * 30 + "c" + "ab" * 60, -5: "x" * 60}
    docs = spark.createDataFrame([(k, t, "m") for k, t in texts.items()], "doc_id bigint, text string, mark string")
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeated_spans(docs).collect()}
    assert got == _brute(texts)
    assert remove_repeated_spans(docs.limit(0)).count() == 0
