"""Personal data replaced by surrogates of the same kind.

E-mail addresses, phone, card, social security and bank account numbers, IP addresses and
names after a title are found in whole texts. A surrogate is drawn from a keyed hash of
what it replaces, so one person or number gets the same surrogate in every document, and
without the key nobody can tell which. It keeps the format: digits stay digits, punctuation
stays, a name keeps its script, and a given name its gender.

Two different originals must not share a surrogate, and no surrogate may be an original
that occurs in the corpus. All surrogates are checked for that, and the few that clash are
drawn again. Everything is built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewise.llm.columns import unused_name
from scorewise.sources.scratch import Scratch, small_side

FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "госпожа")
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "господин")
_NAME = r"\p{Lu}[\p{L}'’-]+"
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "card": r"(?<!\d)(?:\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5})(?!\d)",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "name": rf"(?<!\p{{L}})(?:{'|'.join(FEMALE_TITLES + MALE_TITLES)})\.? {_NAME}(?: {_NAME})?",
}


def _any_of(*kinds: str) -> str:
    return "|".join(f"(?:{PATTERNS[k]})" for k in kinds)


#: Any entity. The first character decides which patterns are tried at all.
_ANY = (
    f"{_any_of('email')}|(?=[\\d+(])(?:{_any_of('ip', 'card', 'phone', 'ssn')})"
    f"|(?=[A-Z{''.join(t[0] for t in FEMALE_TITLES + MALE_TITLES)}])(?:{_any_of('iban', 'name')})"
)
_LATIN = "ba be bo da de do ka ke ko la le lo ma me mo ra".split()
_CYRILLIC = "ба бе бо да де до ка ке ко ла ле ло ма ме мо ра".split()


def _kind(found: Column) -> Column:
    tests = [F.when(found.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()]
    return F.coalesce(*tests)


def _units(found: Column) -> Column:
    """What of an entity gets a surrogate: the words of a name, or else all of it."""
    words = F.split(found, " ")
    female = words[0].rlike(f"^(?:{'|'.join(FEMALE_TITLES)})\\.?$")
    last = F.struct(F.lit("surname").alias("kind"), F.element_at(words, -1).alias("value"))
    given = F.struct(F.when(female, "female").otherwise("male").alias("kind"), words[1].alias("value"))
    return F.when(_kind(found) != "name", F.array(F.struct(_kind(found).alias("kind"), found.alias("value")))) \
        .when(F.size(words) > 2, F.array(given, last)).otherwise(F.array(last))


def _drawn(value: Column, digest: Column) -> Column:
    """``value`` with every ASCII letter and digit replaced by one of its kind from the digest."""
    digits, letters = F.translate(digest, "abcdef", "482905"), F.translate(digest, "0123456789abcdef", "bcdfghklmnprstvz")
    one = lambda text, i: F.substr(text, i % 64 + 1, F.lit(1))
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike("[0-9]"), one(digits, i))
                                    .when(c.rlike("[a-z]"), one(letters, i)).when(c.rlike("[A-Z]"), F.upper(one(letters, i))).otherwise(c)), "")


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The surrogate of one unit; a higher ``attempt`` draws another one."""
    digest = F.sha2(F.concat_ws("\0", F.lit(key), kind, value, attempt.cast("string")), 256)
    byte = lambda i: F.conv(F.substr(digest, 2 * i + 1, F.lit(2)), 16, 10).cast("int")
    more = F.substr(F.translate(digest, "0123456789", "ghkmnprstz"), F.lit(40), 3 * attempt)  # room for more tries
    host = F.substring_index(value, "@", -1)
    email = F.concat(_drawn(F.substring_index(value, "@", 1), digest), more, F.lit("@"),
                     F.substr(F.translate(F.sha2(F.concat_ws("\0", F.lit(key), host), 256), "0123456789", "ghkmnprstz"), F.lit(1), F.lit(8)), F.lit(".example"))
    ip = F.array_join(F.transform(F.split(value, r"\."), lambda o, i: (byte(i) % 254 + 1).cast("string")), ".")
    code = F.regexp_extract(value, r"^(?:\+\d{1,3}(?=\D)|[A-Z]{2}(?=\d\d[ A-Z0-9]{8}))", 0)  # country codes stay
    number = F.concat(code, _drawn(F.substr(value, F.char_length(code) + 1), digest))

    def word(parts: list[str], ends: str) -> Column:
        syllables = F.array(*map(F.lit, parts))
        picked = F.transform(F.sequence(F.lit(0), 3 + attempt), lambda i: F.get(syllables, byte(i % 32) % len(parts)))
        end = F.when(kind == "female", ends[0]).when(kind == "male", ends[1]).otherwise(ends[2])
        return F.initcap(F.concat(F.array_join(picked, ""), end))

    name = F.when(value.rlike(r"\p{IsCyrillic}"), word(_CYRILLIC, "янв")).otherwise(word(_LATIN, "ans"))
    return F.when(kind == "email", email).when(kind == "ip", ip).when(kind.isin("surname", "female", "male"), name).otherwise(number)


def _redrawn(units: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """Units whose first surrogate clashes, with the attempt that does not."""
    taken, pending, attempt = [], units, 0
    while True:
        drawn = pending.withColumn("new", surrogate(F.col("kind"), F.col("value"), F.lit(attempt), key))
        first = F.row_number().over(Window.partitionBy("new").orderBy("kind", "value")) == 1
        drawn = drawn.withColumn("first", first).join(units.select(F.col("value").alias("new"), F.lit(True).alias("original")).distinct(), "new", "left")
        for earlier in taken:
            drawn = drawn.join(earlier.select("new", F.lit(True).alias("used")), "new", "left").withColumn("original", F.coalesce("original", "used")).drop("used")
        drawn = scratch.save(drawn.select("kind", "value", "new", (F.col("first") & F.col("original").isNull()).alias("fine"), F.lit(attempt).alias("attempt")), f"drawn-{attempt}")
        taken.append(drawn.where("fine"))
        pending = drawn.where("not fine").select("kind", "value")
        attempt += 1
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, taken).where("attempt > 0").select("kind", "value", "attempt")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) with surrogates in its texts.

    ``key`` is the secret that decides the surrogates; the same key gives the same ones for
    the same corpus. Null texts stay null, other columns stay as they are, and rows that
    repeat are treated alike. The column ``n_replaced`` counts the entities replaced; a
    column of that name in ``docs`` is replaced.
    """
    entities, doc, drawn = (unused_name(docs, c) for c in ("_found", "_doc", "_again"))
    found = F.regexp_extract_all("text", F.lit(_ANY), F.lit(0))
    with Scratch(docs.sparkSession) as scratch:
        units = docs.select("doc_id", F.explode(F.flatten(F.transform(found, _units))).alias("u")).select("doc_id", "u.*").distinct()
        units = scratch.save(units, "units")
        again = _redrawn(units.select("kind", "value").distinct(), key, scratch)
        per_doc = units.join(again, ["kind", "value"]).groupBy(F.col("doc_id").alias(doc)).agg(
            F.map_from_entries(F.collect_set(F.struct(F.concat_ws("\0", "kind", "value"), "attempt"))).alias(drawn))
        per_doc = small_side(scratch.keep(per_doc, "drawn_again"))

    def replaced(entity: Column) -> Column:
        new = F.transform(_units(entity), lambda u: surrogate(
            u["kind"], u["value"], F.coalesce(F.try_element_at(drawn, F.concat_ws("\0", u["kind"], u["value"])), F.lit(0)), key))
        return F.when(_kind(entity) == "name", F.concat_ws(" ", F.substring_index(entity, " ", 1), new)).otherwise(new[0])

    text = F.zip_with(F.split("text", _ANY, -1), F.col(entities), lambda between, e: F.concat(between, F.when(e.isNull(), "").otherwise(replaced(e))))
    columns = [c for c in docs.columns if c != "n_replaced"]
    joined = docs.select(*columns).withColumn(entities, found).join(per_doc, F.col("doc_id").eqNullSafe(F.col(doc)), "left")
    return joined.select(*(F.when(F.size(entities) > 0, F.array_join(text, "")).otherwise(F.col("text")).alias("text") if c == "text" else c for c in columns),
                         F.greatest(F.size(entities), F.lit(0)).alias("n_replaced"))
