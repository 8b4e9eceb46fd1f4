"""The corpus pipeline keeps its promises from stage to stage."""

from __future__ import annotations

import corpus_pipeline
from scorewise.llm import contamination, near_duplicates, queries, surrogates
from scorewise.sources.scratch import Scratch


def test_stages(spark, odd_dir):
    docs, scratch = queries.table(spark, odd_dir, "documents"), Scratch(spark)
    columns, before = docs.columns, docs.count()
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = scratch.keep(stage(spark, docs, odd_dir), f"s{k}")
        assert docs.columns == columns
        left = docs.count()
        assert (left < before) if k < 3 else left == before
        before = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == before


def test_rows_with_repeated_or_missing_ids(spark):
    copied, unique, passage = (" ".join(f"{w}{i}" for i in range(40)) for w in "cup")
    rows = [(3, copied), (5, copied), (5, unique), (7, unique), (7, unique), (None, copied), (None, copied), (None, passage), (None, passage), (9, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = near_duplicates.remove_near_duplicates(docs)
    key = lambda r: (str(r[0]), str(r[1]))
    want = [(3, copied), (5, unique), (None, passage), (9, ""), (None, None)]
    assert sorted(map(tuple, left.collect()), key=key) == sorted(want, key=key)
    clean = contamination.remove_contaminated(docs, spark.createDataFrame([(1, passage), (2, copied)], "item_id bigint, text string"))
    want = [(5, unique), (7, unique), (7, unique), (9, ""), (None, None)]
    assert sorted(map(tuple, clean.collect()), key=key) == sorted(want, key=key)


def test_columns_of_the_caller_stay_as_they_are(spark, odd_dir):
    text = "The caller can be reached at 555-123-4567 on any working day of the week."  # made up
    names = ["_row", "_found", "_doc", "_again", "component_id", "n", "item"]
    docs = spark.createDataFrame([(k, text, *(f"{c}{k}" for c in names)) for k in (1, 2)], ", ".join(["doc_id bigint, text string", *(f"{c} string" for c in names)]))
    for made in (near_duplicates.remove_near_duplicates(docs), contamination.remove_contaminated(docs, queries.table(spark, odd_dir, "benchmark")),
                 surrogates.replace_personal_data(docs, "a key for tests")):
        for r in made.collect():
            assert [r[c] for c in names] == [f"{c}{r.doc_id}" for c in names]
