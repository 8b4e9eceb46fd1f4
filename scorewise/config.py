"""Business constants shared by every job: targets, thresholds, labels.

Kept in one frozen object so a team can override a value in one place
(``dataclasses.replace(DEFAULTS, ranking_min_evaluations=50)``) and pass it on.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Text cells that the raw export uses for "no value"; an exact match becomes null.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# The twelve business columns of an evaluation export, in file order.
BUSINESS_COLUMNS = (
    "Evaluation_ID", "Date", "Agent", "Team", "Supervisor", "Process",
    "Evaluation_Score", "Errors", "Critical_Error", "Customer_Satisfaction",
    "Resolution_Time_Min", "Status",
)

# Label columns that are trimmed and title-cased by normalisation.
LABEL_COLUMNS = ("Agent", "Team", "Supervisor", "Process", "Critical_Error", "Status")


@dataclass(frozen=True)
class QualityConfig:
    """Targets and thresholds of the quality programme."""

    # KPI targets
    qa_score_target: float = 85.0
    pass_rate_target: float = 85.0
    critical_rate_target: float = 2.0
    csat_target: float = 4.2
    # score categories, best first: (lower bound, label)
    category_bounds: tuple = ((95.0, "Excellent"), (90.0, "Good"), (85.0, "Meets Target"))
    category_floor_label: str = "Below Target"
    category_null_label: str = "Unknown"
    # agents need this many evaluations to be ranked
    ranking_min_evaluations: int = 30
    # a group median is used for CSAT filling only with this many values
    imputation_min_values: int = 3
    # agent-month groups need this many rows in the month-over-month view
    agent_month_min_evaluations: int = 5
    # data-quality score tiers: (lower bound, label)
    quality_tiers: tuple = ((98.0, "High"), (95.0, "Good"), (90.0, "Acceptable"))
    quality_floor_tier: str = "Low"
    # correlation strength cut points on |r|
    correlation_bounds: tuple = ((0.7, "Strong"), (0.4, "Moderate"), (0.2, "Weak"))
    # dead bands of the month-over-month trend labels
    agent_trend_band: float = 2.0
    monthly_trend_band: float = 0.5
    # label of a null text after normalisation
    null_label: str = "Nan"
    unknown_supervisor: str = "Unknown"
    allowed_critical: tuple = ("Yes", "No")
    allowed_status: tuple = ("Pass", "Fail")
    date_format: str = "yyyy-MM-dd"
    extra: dict = field(default_factory=dict)


DEFAULTS = QualityConfig()
