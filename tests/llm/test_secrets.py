"""Secret scanning on made-up credentials, and the pipeline's whole run."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from scorewise.llm import queries, secrets


def _made_up_findings(rng, n):
    """Invented credentials and harmless look-alikes, with labels."""
    hexes = lambda k: "".join(rng.choices("0123456789abcdef", k=k))
    for _ in range(n):
        yield f'{rng.choice(["token", "api_key", "password"])} = "{hexes(40)}"', 1
        yield rng.choice([f"order {rng.randint(10**15, 10**16)} ", f"sha1 checksum {hexes(40)} ", f"see general_report_page_{rng.randint(10, 99)} ", f"commit {hexes(40)}."]), 0


def test_forest_on_held_out_findings(spark):
    rows = [(k, text, label, "src") for k, (text, label) in enumerate(_made_up_findings(random.Random(1), 300))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int, path string")
    found = secrets.find_candidates(docs, "path").join(docs.select("doc_id", "label"), "doc_id")
    assert found.count() == len(rows)
    model = secrets.fit_secret_model(found.where("doc_id < 400"))
    held = secrets.score_candidates(found.where("doc_id >= 400"), model)
    assert held.where(F.col("is_secret") == (F.col("label") == 1)).count() >= 0.97 * held.count()


def test_context_does_not_hide_secrets(spark):
    # All keys, numbers and addresses are made up.
    rng = random.Random(4)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    texts = [t for _ in range(60) for t in (f'token = "{key()}"', f"card {rng.randint(10**15, 10**16 - 1)} ", f"sha1 checksum {key()} ")]
    hidden = [f'mail x@mail6.example.com token = "{key()}"', f'order it: api_key = "{key()}"', f"he wrote {key()} on the wall"]
    docs = spark.createDataFrame(list(enumerate(texts + hidden)), "doc_id bigint, text string")
    found = secrets.find_candidates(docs)
    scored = secrets.score_candidates(found, secrets.fit_secret_model(secrets.presumed_findings(found)))
    assert {r.doc_id for r in scored.where("is_secret").collect()} == {k for k in range(len(texts + hidden)) if k % 3 == 0 or k >= len(texts)}


def test_values_of_secret_names_are_candidates(spark):
    # All credentials are made up.
    cases = {
        'password = "Tr0ub4dor&3"': ["Tr0ub4dor&3"], "passphrase: 'correct horse battery'": ["correct horse battery"], "DB_PASSWORD=pa$$.w@rd!x, next": ["pa$$.w@rd!x"],
        "api_key=0123456789abcdef0123": ["0123456789abcdef0123"], "Authorization: Bearer ab.cd.ef": ["ab.cd.ef"], '{"token": "x1"}': ["x1"], "see the password page": [],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id bigint, text string")
    got = {k: [] for k in range(len(cases))}
    for r in secrets.find_candidates(docs).orderBy("doc_id", "nth").collect():
        got[r.doc_id].append(r.candidate)
    assert list(got.values()) == list(cases.values())


def test_odd_texts(spark):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([None, "", "short1", "a1" * 20_000, 'k="' + "b2" * 9 + '"x' + "c3" * 9])], "doc_id bigint, text string")
    found = secrets.find_candidates(docs)
    assert sorted((r.doc_id, r.nth, len(r.candidate), r.before[-3:], r.after) for r in found.collect()) == [(3, 0, 40_000, "", ""), (4, 0, 18, 'k="', '"'), (4, 1, 19, '"', "")]
    assert secrets.find_candidates(docs.limit(0)).count() == 0


def test_secrets_of_the_table(spark, sf01):
    found = queries.document_secrets(spark, sf01)
    assert found.where("is_secret").count() > 0 and found.where("not is_secret").count() > 0
