"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

A candidate is a long run of key characters with a digit in it, or any value assigned to a
name such as ``password``. Most are harmless: card
and order numbers, file names, checksums. A random forest tells them apart by length, by
how often the kind of character changes, by how much of the candidate dictionary words
cover, by the path it was found under and by the words around it. It is trained on
findings that were labelled before. Everything runs on built-in functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent words and word parts of English text and source code.
DICTIONARY = (
    "able", "access", "account", "address", "and", "back", "build", "class", "client", "code", "com", "config", "content", "data",
    "date", "default", "doc", "error", "example", "file", "for", "from", "general", "group", "head", "html", "http", "image", "index",
    "info", "ing", "ion", "item", "line", "list", "main", "name", "net", "node", "number", "object", "order", "page", "part", "path",
    "post", "project", "public", "release", "report", "sample", "server", "service", "source", "start", "state", "string", "system",
    "table", "test", "text", "the", "this", "time", "type", "update", "user", "value", "version", "view", "web", "with", "work",
)
SECRET_WORDS = "api|auth|bearer|credential|key|passphrase|passwd|password|pwd|secret|token"
HARMLESS_WORDS = "checksum|commit|digest|example|hash|isbn|md5|order|sha1|sha256|uuid|version"
_TO_SECRET = f"(?i:{SECRET_WORDS})[\\w-]{{0,20}}[\"']?\\s{{0,3}}[=:]>?\\s{{0,3}}(?i:(?:bearer|basic)\\s)?"
#: A value in quotes or without spaces, after an assignment to a secret's name.
_VALUE = (
    f"(?<=[\"'])(?<={_TO_SECRET}\")[^\"\\n]++(?=\")|(?<=[\"'])(?<={_TO_SECRET}')[^'\\n]++(?=')"
    f"|(?<=[=:>\\s])(?=[^\\s\"'=:>])(?<=[=:]>?\\s{{0,3}}|(?i:bearer|basic)\\s)(?<={_TO_SECRET})(?!(?i:bearer|basic)\\s)[^\\s\"']*[^\\s\"'.,;)]"
)
_KEY = f"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+\\d)(?=[A-Za-z0-9+/_=-]{{16}})(?![\\w-]{{0,30}}?(?i:{SECRET_WORDS})[\\w-]{{0,20}}=)[A-Za-z0-9+/_=-]{{16,}}+"
#: The first characters before a place decide whether a value is tried there at all.
CANDIDATE = f"(?<=[=:>\\s\"'])(?:{_VALUE})|{_KEY}"
#: Ends of a text before a candidate: an assignment to a secret's name, a harmless name.
_ASSIGNED = f"{_TO_SECRET}[\"']?$"
_HARMLESS = f"(?<![a-z0-9.@-])(?:{HARMLESS_WORDS})(?![a-z0-9])\\W*$"
FEATURES = (
    "length", "changes", "digits", "distinct", "hex_only", "dictionary", "test_path", "secret_word", "harmless_word", "assigned", "quoted",
)


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Candidates in whole texts of ``docs`` (``doc_id``, ``text`` and the column named ``path``).

    Returns ``doc_id``, ``nth`` (from 0, within the text), ``candidate``, ``before`` (up to 40
    characters), ``after`` (one character) and ``path``. Null and empty texts have none.
    """
    found, between = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)), F.split("text", CANDIDATE, -1)
    where = F.col(path).cast("string") if path else F.lit("")
    rows = docs.select("doc_id", F.coalesce(where, F.lit("")).alias("path"), found.alias("f"), between.alias("b")).where(F.size("f") > 0)
    item = F.transform("f", lambda c, i: F.struct(
        i.alias("nth"), c.alias("candidate"), F.right(F.get("b", i), F.lit(40)).alias("before"), F.left(F.get("b", i + 1), F.lit(1)).alias("after")))
    return rows.select("doc_id", "path", F.explode(item).alias("c")).select("doc_id", "c.*", "path")


def features(candidate: Column, before: Column, after: Column, path: Column) -> Column:
    """The features of a candidate, in the order of FEATURES."""
    n = F.char_length(candidate)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(candidate, "[a-z]+", "l"), "[A-Z]+", "U"), "[0-9]+", "9"), "[^lU9]+", ".")
    bare = F.regexp_replace(F.lower(candidate), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")
    said = F.lower(before)
    values = (
        n, (F.char_length(kinds) - 1) / n, F.char_length(F.regexp_replace(candidate, "[^0-9]", "")) / n, F.size(F.array_distinct(F.split(candidate, ""))) / n,
        candidate.rlike("^[0-9a-fA-F]+$"), 1 - F.char_length(bare) / n, F.lower(path).rlike("test|example|sample|fixture|mock|docs?/"),
        said.rlike(SECRET_WORDS), said.rlike(_HARMLESS), said.rlike("[=:]>?\\s*(?:(?:bearer|basic)\\s)?[\"']?$"), before.rlike("[\"']$") & after.isin("'", '"'),
    )
    return F.array(*(v.cast("double") for v in values))


def _with_features(findings: DataFrame) -> DataFrame:
    return findings.withColumn("features", array_to_vector(features(*map(F.col, ("candidate", "before", "after", "path")))))


def fit_secret_model(labelled: DataFrame, max_rows: int = 50_000) -> RandomForestClassificationModel:
    """A forest from ``labelled`` findings: the columns of ``find_candidates`` and ``label`` (1: a secret).

    Where there are more, the ``max_rows`` with the smallest hashes are taken. Findings
    without a label are ignored; findings of one kind alone give a constant answer.
    """
    rows = labelled.where(F.col("label").isin(0, 1)).orderBy(F.xxhash64("candidate", "before"), "label").limit(max_rows)
    rows = _with_features(rows).select("features", F.col("label").cast("double").alias("label"))
    return RandomForestClassifier(numTrees=40, maxDepth=6, seed=7, featureSubsetStrategy="sqrt").fit(rows)


def score_candidates(findings: DataFrame, model: RandomForestClassificationModel, threshold: float = 0.5) -> DataFrame:
    """``findings`` with ``score`` (share of the forest's votes for a secret) and ``is_secret``."""
    scored = model.transform(_with_features(findings))
    score = vector_to_array("probability")
    score = F.when(F.size(score) > 1, F.get(score, F.lit(1))).otherwise(0.0)
    return scored.select(*findings.columns, score.alias("score")).withColumn("is_secret", F.col("score") >= threshold)


def presumed_label(candidate: Column, before: Column) -> Column:
    """A label for findings that nobody has reviewed, where the context leaves little doubt.

    1: assigned to a name such as ``token``, in quotes or not just letters; 0: any other plain number, or a candidate right
    after a harmless name; null: anything else.
    """
    said = F.lower(before)
    clear = before.rlike("[\"']$") | candidate.rlike("[^\\p{L}]")
    return F.when(said.rlike(_ASSIGNED) & clear, 1).when(candidate.rlike("^[0-9-]+$") | said.rlike(_HARMLESS), 0)


def presumed_findings(findings: DataFrame) -> DataFrame:
    """``findings`` with a presumed ``label``, and its secrets once more without their context.

    A key is as secret bare in prose or in a key block as behind its name, so a forest must
    not learn that only assigned ones count.
    """
    labelled = findings.withColumn("label", presumed_label(F.col("candidate"), F.col("before")))
    bare = labelled.where("label = 1").withColumns({"before": F.lit(""), "after": F.lit("")})
    return labelled.unionByName(bare)
