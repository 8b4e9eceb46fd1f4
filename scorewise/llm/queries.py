"""Corpus jobs over the tables of one folder, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.llm import (
    alignment, chat_format, contamination, lattice, near_duplicates, neighbours, packing, quality, repeated_spans, secrets, surrogates, token_files,
)
from scorewise.sources.scratch import Scratch
from scorewise.sources.tables import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_held_out_fold(doc_id: str = "doc_id"):
    """One document in five, chosen by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


QUALITY_THRESHOLD = 0.3


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt outside the held-out fold."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = quality.fit_quality_model(docs, labels.where(~in_held_out_fold()))
    return quality.score_quality(docs, model).select(
        "doc_id", in_held_out_fold().alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    docs = table(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 2048, end_id=0, keep_ids=False)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to token files and list what the files hold."""
    path = f"{Scratch(spark).path}/tokens"
    token_files.write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, path, keep_ids=False)


def formatted_chats(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Format all conversations, store the examples, and summarise what was stored."""
    return chat_format.summarize_examples(Scratch(spark).keep(chat_format.format_conversations(turns), "chats"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    found = contamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", items.alias("items_sha256"), "contaminated")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def surrogate_key(spark: SparkSession) -> str:
    """The secret for surrogates, from the session setting ``scorewise.surrogate.key``."""
    return spark.conf.get("scorewise.surrogate.key", "set scorewise.surrogate.key")


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced."""
    return surrogates.replace_personal_data(table(spark, data_dir, "documents"), surrogate_key(spark)).select("doc_id", "text", "n_replaced")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secret candidates of all documents, judged by a forest trained on findings with a clear context."""
    with Scratch(spark) as scratch:
        found = scratch.keep(secrets.find_candidates(table(spark, data_dir, "documents"), "source"), "candidates")
        scored = secrets.score_candidates(found, secrets.fit_secret_model(secrets.presumed_findings(found)))
    return scored.select("doc_id", "nth", F.sha2("candidate", 256).alias("candidate_sha256"), "score", "is_secret")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the spans of earlier ones."""
    kept = repeated_spans.remove_repeated_spans(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learnt from nine in ten of them."""
    docs, held_out = table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = lattice.score_texts(docs, ~held_out, tokenizer_file("piece_bpe_32k.model"), F.col("lang"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies cover every document."""
    found = alignment.align_tokenizers(
        table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), keep_groups=False)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
