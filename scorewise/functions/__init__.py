"""Column expressions: rounding, means, text normalisation, dates, statistics.

All are built from ``pyspark.sql.functions`` so they stay inside the JVM and
whole-stage code generation; none is a Python UDF.
"""

from scorewise.functions.numeric import (
    mean_of,
    pct_of,
    round_even,
    round_half_up,
    safe_corr,
)
from scorewise.functions.text import null_tokens_to_null, strip_spaces, title_case
from scorewise.functions.dates import bi_week, parse_iso_date

__all__ = [
    "mean_of",
    "pct_of",
    "round_even",
    "round_half_up",
    "safe_corr",
    "null_tokens_to_null",
    "strip_spaces",
    "title_case",
    "bi_week",
    "parse_iso_date",
]
