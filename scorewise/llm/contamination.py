"""Benchmark contamination by winnowed fingerprints.

Texts are compared by windows of 13 words. From the hashes of all runs of 8 words, each
window selects the smallest one as its fingerprint, so neighbouring windows mostly share
theirs, and a window that occurs in two texts selects the same fingerprint in both. One
row per fingerprint is joined with the fingerprints of the benchmark; each hit is then
extended to the full windows around it. Every shared window is found this way.

Items of fewer than 13 words are one window each. They are too short to winnow and are
looked up by a hash of all runs of their length. Everything is built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise.llm.columns import unused_name
from scorewise.sources.scratch import Scratch, small_side

WINDOW, GRAM = 13, 8
#: Windows that one fingerprint row carries at most.
CHUNK = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters that lower() leaves alone or treats as the ASCII rule does.
_PLAIN = "^[\\x00-\\x7F\\u00DF-\\u00FF]*$"


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words, A-Z in lower case; null has no words."""
    low = F.when(text.rlike(_PLAIN), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    words = F.array_remove(F.split(F.coalesce(low, F.lit("")), "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _ahead(name: str, n: int, combine) -> Column:
    """Combine every entry of an array column with the one ``n`` places on."""
    return F.zip_with(name, F.slice(name, n + 1, F.greatest(F.size(name) - n, F.lit(0))), combine)


def _grams(df: DataFrame, length: int, out: str) -> DataFrame:
    """Column ``out``: hashes of all runs of ``length`` words of ``h`` (empty if there are fewer)."""
    have, df = 1, df.withColumn(out, F.col("h"))
    while have < length:
        step = min(have, length - have)
        df = df.withColumn(out, _ahead(out, step, lambda a, b: F.xxhash64(a, b)))
        have += step
    return df.withColumn(out, F.slice(out, 1, F.greatest(F.size("h") - length + 1, F.lit(0))))


def _winnowed(df: DataFrame) -> DataFrame:
    """Add ``windows`` (hash of every 13-word window) and ``marks`` (its fingerprint)."""
    df = _grams(df, GRAM, "marks")
    df = df.withColumn("windows", _ahead("marks", WINDOW - GRAM, lambda a, b: F.xxhash64(a, b)))
    for step in (1, 2, 2):  # smallest of 2, of 4, of 6 neighbours
        df = df.withColumn("marks", _ahead("marks", step, lambda a, b: F.least(a, b)))
    size = F.greatest(F.size("h") - WINDOW + 1, F.lit(0))
    return df.withColumns({c: F.slice(c, 1, size) for c in ("windows", "marks")})


def _chunks() -> Column:
    """Runs of windows with one fingerprint, at most CHUNK long: (mark, at, windows)."""
    starts = F.filter(F.sequence(F.lit(0), F.size("marks") - 1), lambda i: (i % CHUNK == 0) | (F.get("marks", i) != F.get("marks", i - 1)))
    rows = F.transform(starts, lambda i: F.struct(F.get("marks", i).alias("mark"), i.alias("at"), F.slice("windows", i + 1, CHUNK).alias("windows")))
    return F.when(F.size("marks") > 0, rows)


def _short_runs(length: int) -> Column:
    """Every run of ``length`` words as a row of its own, in the form of ``_chunks``."""
    return F.transform(f"g{length}", lambda g, i: F.struct(F.xxhash64(g, F.lit(length)).alias("mark"), i.alias("at"), F.array(g).alias("windows")))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents of ``docs`` (``doc_id``, ``text``) hold windows of ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any window found), ``n_items``,
    ``items`` (sorted ids of the items found, as strings) and ``contaminated`` (at least one
    word in twenty is hit). Texts without words have zeros. Rows that repeat a ``doc_id`` with
    an equal text count once, with another text apart; items without an id or words are
    ignored; other columns are ignored.
    """
    with Scratch(docs.sparkSession) as scratch:
        items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item"), word_hashes(F.col("text")).alias("h"))
        items = scratch.save(items.where(F.size("h") > 0).distinct(), "items")
        short = sorted(r.n for r in items.select(F.size("h").alias("n")).where(F.col("n") < WINDOW).distinct().collect())  # at most 12 lengths
        long = _winnowed(items).select("item", F.explode(F.arrays_zip("marks", "windows")).alias("w")).select("item", F.col("w.marks").alias("mark"), F.col("w.windows").alias("window"), F.lit(WINDOW).alias("length"))
        wanted = reduce(DataFrame.unionByName, (
            _grams(items.where(F.size("h") == n), n, "g").select("item", F.xxhash64(F.get("g", F.lit(0)), F.lit(n)).alias("mark"), F.get("g", F.lit(0)).alias("window"), F.lit(n).alias("length"))
            for n in short), long)
        wanted = scratch.save(wanted.distinct(), "benchmark_windows")

        texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), word_hashes(F.col("text")).alias("h"))
        texts = reduce(lambda df, n: _grams(df, n, f"g{n}"), short, _winnowed(texts))
        nothing = F.array(F.struct(F.lit(None).cast("bigint").alias("mark"), F.lit(0).alias("at"), F.lit(None).cast("array<bigint>").alias("windows")))
        rows = F.concat(nothing, *(F.coalesce(c, F.slice(nothing, 1, 0)) for c in [_chunks(), *map(_short_runs, short)]))
        found = texts.select("doc_id", "text_key", F.size("h").cast("long").alias("n_words"), F.explode(rows).alias("r")).select("doc_id", "text_key", "n_words", "r.*")
        hits = found.join(small_side(wanted), "mark", "left").where("mark is null or array_contains(windows, window)")
        places = F.filter(F.sequence(F.lit(0), F.size("windows") - 1), lambda i: F.get("windows", i) == F.col("window"))
        hits = hits.select("doc_id", "text_key", "n_words", "item", "length", F.explode_outer(F.when(F.col("mark").isNotNull(), F.transform(places, lambda i: i + F.col("at")))).alias("at"))
        key = ["doc_id", "text_key", "n_words"]
        hits = scratch.save(hits.distinct(), "hits")

        named = hits.groupBy(*key).agg(F.sort_array(F.collect_set("item")).alias("items"))
        spans = hits.where("at is not null").groupBy(*key, "at").agg(F.max(F.col("at") + F.col("length")).alias("end"))
        before = F.max("end").over(Window.partitionBy(*key).orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
        covered = spans.withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest("at", F.coalesce(before, F.lit(0))))).groupBy(*key).agg(F.sum("new").alias("n_hit"))
        same = [named[k].eqNullSafe(covered[k]) for k in key]
        n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
        result = named.join(covered, same, "left").select(named["doc_id"], named["n_words"], n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), "items")
        return scratch.keep(result.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))), "contamination")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is not contaminated, with all their columns.

    Every row is judged by its own text, whether its ``doc_id`` is null or repeats.
    """
    row = unused_name(docs, "_row")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    bad = contamination(rows.select(F.col(row).alias("doc_id"), "text"), benchmark).where("contaminated").select(F.col("doc_id").alias(row)).distinct()
    return rows.join(small_side(bad), row, "left_anti").select(*docs.columns)
