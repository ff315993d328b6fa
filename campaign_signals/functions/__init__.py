"""Column expressions: rounding, dates, risk scoring, payload JSON and names."""

from campaign_signals.functions.dates import utc_date, week_start
from campaign_signals.functions.risk import (
    DEFAULT_RISK_MODEL,
    RiskModel,
    risk_category,
    risk_index,
    temp_midpoint,
    temp_range,
)
from campaign_signals.functions.rounding import (
    div_round_half_away,
    exact,
    mean_from_parts,
    mean_parts,
    pct_half_away,
    python_round,
    round_half_away,
    sum_half_away,
)

__all__ = [
    "DEFAULT_RISK_MODEL",
    "RiskModel",
    "div_round_half_away",
    "exact",
    "mean_from_parts",
    "mean_parts",
    "pct_half_away",
    "python_round",
    "risk_category",
    "risk_index",
    "round_half_away",
    "sum_half_away",
    "temp_midpoint",
    "temp_range",
    "utc_date",
    "week_start",
]
