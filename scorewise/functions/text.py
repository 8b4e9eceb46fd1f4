"""Text expressions for the label columns of the export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorewise.config import MISSING_TOKENS

# Leading or trailing white space of any kind: spaces, tabs, no-break and other
# Unicode spaces. (?U) makes \s follow the Unicode White_Space property.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
# Alternating runs of letters and of non-letters, in any script.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"
# Text that normalisation leaves unchanged: no outer white space, and every
# run of letters is one upper-case letter followed by lower-case letters.
_ALREADY_NORMAL = r"(?U)^(?!\s)(?:\P{L}|\p{Lu}\p{Ll}*+(?!\p{L}))*+(?<!\s)$"


def null_tokens_to_null(c: str | Column, tokens=MISSING_TOKENS) -> Column:
    """Null for a cell that equals one of the missing-value tokens exactly."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)


def strip_spaces(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _OUTER_SPACE, "")


def title_case(c: str | Column) -> Column:
    """First letter of each run of letters upper case, the rest lower case.

    Unlike ``initcap`` this also capitalises after an apostrophe, hyphen,
    digit or underscore: ``o'neil`` -> ``O'Neil``, ``agent_01a`` -> ``Agent_01A``.
    An inner ``İ`` becomes a plain ``i``; its usual lower case adds a mark that would
    end the run of letters the next time.
    """
    col = F.col(c) if isinstance(c, str) else c
    runs = F.regexp_extract_all(col, F.lit(_LETTER_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.translate(F.substring(r, 2, 1 << 30), "İ", "i"))),
        ).otherwise(r),
    )
    return F.array_join(cased, "")


def normalize_label(c: str, null_label: str = "Nan") -> Column:
    """Strip, title-case, and spell a null as ``null_label``.

    Most exported labels are already in normal form; one regular-expression
    test lets them skip the split-and-rejoin path.
    """
    col = F.col(c)
    cased = F.when(col.rlike(_ALREADY_NORMAL), col).otherwise(title_case(strip_spaces(col)))
    return F.coalesce(cased, F.lit(null_label))
