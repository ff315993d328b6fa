"""Ad results against the weather: what the risk score is worth, and spend planned by it.

Results name a place and a day. The weather of that day is its current version,
matched by the exact place name, so results never multiply and those without
weather stay countable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaign_signals.functions.dates import to_date_value
from campaign_signals.functions.risk import DEFAULT_RISK_MODEL, RiskModel, risk_category
from campaign_signals.operators.reports import latest_daily_weather

WEIGHTS = ("temp_weight", "precipitation_weight", "wind_weight")
FITTED_COLUMNS = (
    "category string, results bigint, places bigint, temp_weight double, precipitation_weight double, "
    "wind_weight double, lost_share double"
)
AMOUNT = "decimal(28, 6)"


def one_per_result(results: DataFrame) -> DataFrame:
    """Campaign results without copies."""
    return results.dropDuplicates(["result_id"])


def with_weather(results: DataFrame, daily: DataFrame, *measures: str) -> DataFrame:
    """Results with the current weather of their place and day; nulls where there is none."""
    weather = latest_daily_weather(daily).select("location", F.col("fetch_date").alias("day"), *measures)
    return results.join(weather, ["location", "day"], "left")


def risk_scores(model: RiskModel = DEFAULT_RISK_MODEL) -> list[Column]:
    """Temperature, rain and wind scores as the risk index weighs them; null where a measure is."""
    capped = [("temp_variance_c", model.temp_range_cap_c), ("windspeed_kmh", model.wind_cap_kmh)]
    temp, wind = [F.when(F.col(c).isNotNull(), F.least(F.col(c) / cap, F.lit(1.0))) for c, cap in capped]
    return [temp, F.col("precipitation_prob") / 100, wind]


# ---------------------------------------------------------------- calibration


def _place_moments(scored: DataFrame) -> DataFrame:
    """Per category and place: how conversions vary with each score around the place's means.

    Places differ in their usual conversion rate and in their climate. Both fall
    out here, so only the change from day to day counts. Days weigh by spend.
    """
    names = ("x0", "x1", "x2")
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = scored.groupBy("category", "location").agg(
        F.count("*").alias("results"),
        F.sum("spend").alias("s"),
        F.sum("conversions").alias("c"),
        *[F.sum(F.col("spend") * F.col(x)).alias(f"s_{x}") for x in names],
        *[F.sum(F.col("conversions") * F.col(x)).alias(f"c_{x}") for x in names],
        *[F.sum(F.col("spend") * F.col(a) * F.col(b)).alias(f"s_{a}{b}") for a, b in pairs],
    ).where("c > 0")
    mean = {x: F.col(f"s_{x}") / F.col("s") for x in names}
    # Spend-weighted covariance of each score with the rate relative to the place's own.
    with_rate = {x: F.col(f"c_{x}") * F.col("s") / F.col("c") - F.col(f"s_{x}") for x in names}
    between = {a + b: F.col(f"s_{a}{b}") - F.col(f"s_{a}") * mean[b] for a, b in pairs}
    # A place's rate is relative to its mean day, not to a day without risk; this term corrects for it.
    shift = {a + b: with_rate[a] * mean[b] for a in names for b in names}
    return sums.groupBy("category").agg(
        F.sum("results").alias("results"),
        F.count("*").alias("places"),
        F.array(*[F.sum(with_rate[x]) for x in names]).alias("with_rate"),
        F.array(*[F.sum(between[min(a, b) + max(a, b)]) for a in names for b in names]).alias("between"),
        F.array(*[F.sum(shift[a + b]) for a in names for b in names]).alias("shift"),
    )


def solve_weights(with_rate: np.ndarray, between: np.ndarray, shift: np.ndarray) -> np.ndarray | None:
    """Conversions lost per unit of each score, none below 0; None if no score costs any.

    Looks for the set of scores that explain the losses, where adding any other
    score would only give it a negative part.
    """
    matrix, scale = between - shift, max(np.trace(between), 1e-300)
    for used in (list(c) for size in (3, 2, 1) for c in combinations(range(3), size)):
        square = matrix[np.ix_(used, used)]
        if np.linalg.matrix_rank(square, tol=1e-9 * scale) < len(used):
            continue
        lost = np.zeros(3)
        lost[used] = np.linalg.solve(square, -with_rate[used])
        if (lost[used] > 0).all() and (matrix @ lost + with_rate >= -1e-9 * scale).all():
            return lost
    return None


def fit_risk_weights(
    results: DataFrame, daily: DataFrame, model: RiskModel = DEFAULT_RISK_MODEL, least_results: int = 60
) -> DataFrame:
    """Risk weights per product category, calibrated on conversions per amount spent.

    Fits ``rate = usual rate of the place * (1 - lost)``, where ``lost`` grows with
    the day's temperature, rain and wind scores, by least squares with no negative
    part. The weights are the scores' shares of ``lost_share``, what a day of
    full risk costs; they add up to 1.

    Spark reduces each category to one small matrix. Weights are null for
    categories with fewer than ``least_results`` scored results or whose results
    do not suffer from the weather.
    """
    temp, rain, wind = risk_scores(model)
    usable = one_per_result(results).where("conversions IS NOT NULL AND spend > 0")
    scored = (
        with_weather(usable, daily, "temp_variance_c", "precipitation_prob", "windspeed_kmh")
        .select("category", "location", "spend", "conversions", temp.alias("x0"), rain.alias("x1"), wind.alias("x2"))
        .dropna()
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                lost = solve_weights(
                    np.array(row.with_rate), np.reshape(row.between, (3, 3)), np.reshape(row.shift, (3, 3))
                ) if row.results >= least_results else None
                fitted = [None] * 4 if lost is None else [*(lost / lost.sum()), lost.sum()]
                rows.append([row.category, row.results, row.places, *fitted])
            yield pd.DataFrame(rows, columns=["category", "results", "places", *WEIGHTS, "lost_share"])

    fitted = _place_moments(scored).mapInPandas(solve, FITTED_COLUMNS)
    categories = results.select("category").distinct()
    return categories.join(fitted, "category", "left").withColumns(
        {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("results", "places")}
    )


def category_risk_outlook(
    weights: DataFrame, daily: DataFrame, as_of: dt.date | str, model: RiskModel = DEFAULT_RISK_MODEL
) -> DataFrame:
    """Every coming day of every place, scored for each category with its own weights.

    Categories without fitted weights use the general ones. ``weights`` is a
    model of one row per category; it becomes part of the query.
    """
    usual = (model.temp_weight, model.rain_weight, model.wind_weight)
    models = [
        F.struct(F.lit(row["category"]).alias("category"), *[
            F.lit(float(default if row[WEIGHTS[0]] is None else row[name])).alias(name)
            for name, default in zip(WEIGHTS, usual, strict=True)
        ])
        for row in weights.select("category", *WEIGHTS).collect()
    ]
    coming = latest_daily_weather(daily.where(F.col("fetch_date") >= F.lit(to_date_value(as_of))))
    if not models:
        coming, models = coming.where("false"), [F.struct(F.lit("").alias("category"), *[F.lit(0.0).alias(w) for w in WEIGHTS])]
    index = sum(F.col(f"model.{weight}") * score for weight, score in zip(WEIGHTS, risk_scores(model), strict=True))
    return (
        coming.withColumn("model", F.explode(F.array(*models)))
        .withColumn("category_risk_index", index)
        .select(
            "model.category", "location", "fetch_date", "category_risk_index",
            risk_category(F.col("category_risk_index"), model).alias("risk_category"), "campaign_risk_index",
        )
    )


# ---------------------------------------------------------------- effect and plan


def campaign_weather_effect(results: DataFrame, daily: DataFrame) -> DataFrame:
    """Cost per conversion on days of each risk category, against the product category's own.

    Results without weather or score form a group with a null ``risk_category``, so
    the groups add up to all results with known conversions.
    """
    known = one_per_result(results).where("conversions IS NOT NULL")
    groups = with_weather(known, daily, "risk_category").groupBy("category", "risk_category").agg(
        F.count("*").alias("results"),
        F.sum(F.col("spend").cast(AMOUNT)).alias("spend"),
        F.sum("conversions").alias("conversions"),
    )
    totals = known.groupBy("category").agg(
        F.sum(F.col("spend").cast(AMOUNT)).cast("double").alias("all_spend"), F.sum("conversions").alias("all_conversions")
    )
    spend = F.col("spend").cast("double")
    cpa = F.when(F.col("conversions") != 0, spend / F.col("conversions"))
    usual = F.when(F.col("all_conversions") != 0, F.col("all_spend") / F.col("all_conversions"))
    return groups.join(totals, "category").select(
        "category", "risk_category", "results", spend.alias("spend"), "conversions", cpa.alias("cpa"),
        F.when(usual != 0, cpa / usual - 1).alias("cpa_vs_category"),
    )


def weather_budget_plan(outlook: DataFrame, results: DataFrame, as_of: dt.date | str, days: int = 28) -> DataFrame:
    """Each category's usual daily spend, moved between places toward those with little risk.

    The usual spend is the mean over the ``days`` before ``as_of``; places without
    any take no part. Per category and day the plan adds up to the usual spend.
    Days without a score keep theirs, as do all if every place is at full risk.
    """
    day = to_date_value(as_of)
    recent = one_per_result(results.where(F.col("day").between(F.lit(day - dt.timedelta(days)), F.lit(day - dt.timedelta(1)))))
    usual = (
        recent.groupBy("category", "location")
        .agg((F.sum(F.col("spend").cast(AMOUNT)).cast("double") / days).alias("usual_spend"))
        .where("usual_spend > 0")
    )
    factor = F.col("usual_spend") * F.greatest(1 - F.col("category_risk_index"), F.lit(0.0))
    rows = outlook.select("category", "location", "fetch_date", "category_risk_index").join(usual, ["category", "location"])
    weighed = rows.withColumn("factor", F.when(F.col("category_risk_index").isNotNull(), factor))
    pools = weighed.where("factor IS NOT NULL").groupBy("category", "fetch_date").agg(
        F.sum("usual_spend").alias("pool"), F.sum("factor").alias("factors")
    )
    shared = F.col("pool") * F.col("factor") / F.col("factors")
    return weighed.join(pools, ["category", "fetch_date"], "left").select(
        "category", "location", "fetch_date", "category_risk_index", "usual_spend",
        F.when(F.col("factor").isNotNull() & (F.col("factors") > 0), shared).otherwise(F.col("usual_spend")).alias("planned_spend"),
    )
