"""Campaign risk scoring as Column expressions.

The score weighs three weather inputs that hurt outdoor and weather-sensitive
campaigns: the day's temperature range, the chance of rain and the wind speed.
Each is scaled to [0, 1] (range over 15 degrees and wind over 60 km/h are capped
at 1; rain probability is a percentage and is not capped) and weighted 0.30,
0.50 and 0.20. Any missing input gives no score: a partial day stays partial.

``F.least`` skips nulls, so every formula here is guarded by an explicit
not-null test; otherwise a missing wind would score as maximum risk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaign_signals.functions.rounding import python_round


@dataclass(frozen=True)
class RiskModel:
    """Weights, caps and category thresholds of the campaign risk index."""

    # Default weights, caps and thresholds of the risk index.
    temp_weight: float = 0.30
    rain_weight: float = 0.50
    wind_weight: float = 0.20
    temp_range_cap_c: float = 15.0
    wind_cap_kmh: float = 60.0
    high_threshold: float = 0.70
    medium_threshold: float = 0.40


DEFAULT_RISK_MODEL = RiskModel()


def temp_range(max_c: Column, min_c: Column) -> Column:
    """Daily temperature range (max minus min) to 2 places; null if either is null."""
    return F.when(max_c.isNotNull() & min_c.isNotNull(), python_round(max_c - min_c, 2))


def temp_midpoint(max_c: Column, min_c: Column) -> Column:
    """Midpoint of max and min to 2 places; null if either is null."""
    return F.when(
        max_c.isNotNull() & min_c.isNotNull(), python_round((max_c + min_c) / F.lit(2.0), 2)
    )


def risk_index(
    temp_range_c: Column,
    precip_prob_pct: Column,
    wind_kmh: Column,
    model: RiskModel = DEFAULT_RISK_MODEL,
) -> Column:
    """Weighted campaign risk to 3 places; null if any input is null.

    ``temp_range_c`` is the already rounded range, as stored.
    """
    temp_score = F.least(temp_range_c / F.lit(model.temp_range_cap_c), F.lit(1.0))
    rain_score = precip_prob_pct / F.lit(100.0)
    wind_score = F.least(wind_kmh / F.lit(model.wind_cap_kmh), F.lit(1.0))
    raw = (
        temp_score * F.lit(model.temp_weight)
        + rain_score * F.lit(model.rain_weight)
        + wind_score * F.lit(model.wind_weight)
    )
    complete = temp_range_c.isNotNull() & precip_prob_pct.isNotNull() & wind_kmh.isNotNull()
    return F.when(complete, python_round(raw, 3))


def risk_category(index: Column, model: RiskModel = DEFAULT_RISK_MODEL) -> Column:
    """HIGH, MEDIUM or LOW by threshold; a null index stays null."""
    return (
        F.when(index >= F.lit(model.high_threshold), F.lit("HIGH"))
        .when(index >= F.lit(model.medium_threshold), F.lit("MEDIUM"))
        .when(index.isNotNull(), F.lit("LOW"))
    )
