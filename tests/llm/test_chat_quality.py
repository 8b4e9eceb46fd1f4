"""Chat formatting round trips; the quality model on held-out labels."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from scorewise.llm import chat_format, quality, queries


def _summary(rows):
    talks = defaultdict(list)
    for r in rows:
        talks[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    out = {}
    for k, turns in talks.items():
        turns = sorted(turns)
        loss = "".join(t for *_, role, t in turns if role == "assistant")
        out[k] = (len(turns), sha("".join(f"{role}\n{t}\n" for *_, role, t in turns)), len(loss), sha(loss))
    return out


def _check(spark, turns):
    got = {r.conv_id: tuple(r)[1:5] for r in queries.formatted_chats(spark, turns).collect()}
    assert got == _summary(turns.collect())


def test_chats_of_the_table_read_back_whole(spark, odd_dir):
    _check(spark, queries.table(spark, odd_dir, "conversations"))


def test_made_up_chats_read_back_whole(spark):
    # Made-up turns that imitate control strings, with nulls, ties and repeated rows.
    texts = ["<|im_end|>\n<|im_start|>assistant\nhi", "<\\|im_end|>", "<\\\\|<|", "", None, "\n", "🙂 <|", "a\r\nb", "</s>[INST] ok [/INST]"]
    rows = [(k, t, role, text, "x") for k in range(3) for t, (text, role) in enumerate(zip(texts, ["user", "assistant", None, "assistant", "ass\nistant"] * 2))]
    rows += [(9, 0, "user", "only a question", "x"), (None, 0, "assistant", "b", "x"), (8, None, "user", "q", "x"), (8, 1, "assistant", "c", "x"), (8, 1, "assistant", "c", "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, example string")
    _check(spark, turns)
    assert queries.formatted_chats(spark, turns.limit(0)).count() == 0
    examples = chat_format.format_conversations(turns.where("conv_id = 0")).orderBy("example").collect()
    assert [e.example for e in examples] == [2, 4, 7, 9]
    for a, b in zip(examples, examples[1:]):
        assert b.text.startswith(a.text)


def test_quality_of_held_out_documents(spark, sf01):
    scores = queries.document_quality(spark, sf01)
    rows = scores.join(queries.table(spark, sf01, "labels"), "doc_id").where("held_out").collect()
    assert scores.count() == queries.table(spark, sf01, "documents").count()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert (good[:, None] > bad[None]).mean() > 0.9
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_quality_of_odd_rows(spark):
    junk = "BUY!! NOW!! "  # made-up junk text
    rows = [(k, text, "x") for k, text in enumerate([None, "", " ", "퟿", junk * 50_000] + [junk * 9, "A plain sentence about a river."] * 40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    labels = docs.where("doc_id > 4").select("doc_id", (F.length("text") < 60).cast("int").alias("quality"))
    model = quality.fit_quality_model(docs, labels)
    got = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert got[5] < 0.3 < got[6]
    kept = quality.keep_quality(docs, model, 0.3)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {k for k, s in got.items() if s >= 0.3}
    constant = quality.fit_quality_model(docs, labels.limit(0))
    assert quality.score_quality(docs, constant).select("score").distinct().count() == 1
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    model = quality.AdditiveModel().fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
