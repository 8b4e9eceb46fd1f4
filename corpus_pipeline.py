"""From raw documents to packed training sequences, stage by stage.

Every stage is a function of (spark, docs, data_dir). Its result is stored as Parquet and
read again as the ``docs`` of the next one. All stages but the last return documents with
the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewise.llm import contamination, near_duplicates, packing, quality, queries, surrogates
from scorewise.sources.scratch import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = quality.fit_quality_model(docs, queries.table(spark, data_dir, "labels"))
    return quality.keep_quality(docs, model, queries.QUALITY_THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return contamination.remove_contaminated(docs, queries.table(spark, data_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    return surrogates.replace_personal_data(docs, queries.surrogate_key(spark)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and give each piece its place in a training sequence."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"), 2048, end_id=0, keep_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs, scratch = queries.table(spark, data_dir, "documents"), Scratch(spark)
    for k, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, data_dir), f"stage-{k}")
    return docs
