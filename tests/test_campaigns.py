"""Campaign results against the weather: known weights come back, sums hold, odd rows count."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from campaign_signals.operators import campaigns
from campaign_signals.plans import campaigns as queries
from campaign_signals.schemas import CAMPAIGN_RESULTS_SCHEMA, DAILY_WEATHER_SCHEMA

FIRST = dt.date(2025, 3, 1)
LOADED = dt.datetime(2025, 2, 28, tzinfo=dt.timezone.utc)


def weather_row(location, day, temp_range, rain, wind, risk=None, category=None, loaded=LOADED):
    return (day, location, "X", 0.0, 0.0, 0.0, 0.0, 0.0, temp_range, 0.0, rain, wind, 0.0, risk, category, "run", loaded)


@pytest.fixture(scope="module")
def made_up(spark):
    """Places with their own climate and conversion rate, and losses with known weights."""
    chance = random.Random(3)
    true = {"kites": (0.2, 0.3, 0.5), "tents": (0.0, 0.8, 0.2), "books": (0.0, 0.0, 0.0)}
    weather, results = [], []
    for place in range(12):
        rate, mildness = chance.uniform(0.5, 3), chance.uniform(0.3, 1)
        for i in range(60):
            day = FIRST + dt.timedelta(i)
            scores = [chance.random() * mildness for _ in range(3)]
            weather.append(weather_row(f"p{place}", day, scores[0] * 15, scores[1] * 100, scores[2] * 60))
            for category, weights in true.items():
                lost = 0.6 * sum(w * x for w, x in zip(weights, scores))
                spend = chance.uniform(1e6, 5e6)
                results.append((len(results), day, f"p{place}", category, spend, round(spend * rate * (1 - lost))))
    results += results[:50] + [(-1, FIRST, "p0", "kites", 1e9, None), (-2, FIRST, "elsewhere", "new", 5.0, 7)]
    return (
        spark.createDataFrame(results, CAMPAIGN_RESULTS_SCHEMA),
        spark.createDataFrame(weather, DAILY_WEATHER_SCHEMA),
        true,
    )


def test_known_weights_come_back(made_up):
    results, weather, true = made_up
    fitted = {r["category"]: r for r in campaigns.fit_risk_weights(results, weather).collect()}
    for category in ("kites", "tents"):
        found = [fitted[category][w] for w in campaigns.WEIGHTS]
        assert found == pytest.approx(true[category], abs=1e-4) and sum(found) == pytest.approx(1)
        assert fitted[category]["lost_share"] == pytest.approx(0.6, abs=1e-4)
        assert (fitted[category]["results"], fitted[category]["places"]) == (720, 12)
    assert fitted["new"]["temp_weight"] is None and fitted["new"]["results"] == 0


def test_outlook_uses_each_categorys_weights(spark, made_up):
    weights = spark.createDataFrame(
        [("kites", 0.2, 0.3, 0.5), ("new", None, None, None)], "category string, " + " double, ".join(campaigns.WEIGHTS) + " double"
    )
    rows = [
        weather_row("a", FIRST, 30.0, 100.0, 30.0, 0.9, "HIGH"), weather_row("a", FIRST + dt.timedelta(1), None, 1.0, 1.0),
        weather_row("a", FIRST - dt.timedelta(1), 1.0, 1.0, 1.0),
    ]
    daily = spark.createDataFrame(rows, DAILY_WEATHER_SCHEMA)
    found = {(r["category"], r["fetch_date"].day): r for r in campaigns.category_risk_outlook(weights, daily, FIRST).collect()}
    assert set(found) == {("kites", 1), ("kites", 2), ("new", 1), ("new", 2)}
    assert found["kites", 1]["category_risk_index"] == pytest.approx(0.2 + 0.3 + 0.25)
    assert found["new", 1]["category_risk_index"] == pytest.approx(0.3 + 0.5 + 0.1)
    assert (found["kites", 1]["risk_category"], found["kites", 1]["campaign_risk_index"]) == ("HIGH", 0.9)
    assert found["new", 2]["category_risk_index"] is None and found["new", 2]["risk_category"] is None
    assert campaigns.category_risk_outlook(weights.limit(0), daily, FIRST).count() == 0


def test_effect_groups_add_up_to_all_results(spark, small_dir):
    totals = spark.read.parquet(f"{small_dir}/campaign_results.parquet").dropDuplicates(["result_id"]).where(
        "conversions IS NOT NULL"
    ).groupBy("category").agg({"result_id": "count", "spend": "sum", "conversions": "sum"}).collect()
    groups = queries.campaign_weather_effect(spark, small_dir).collect()
    for category, *expected in [(r["category"], r["count(result_id)"], r["sum(spend)"], r["sum(conversions)"]) for r in totals]:
        own = [r for r in groups if r["category"] == category]
        assert [sum(r[c] for r in own) for c in ("results", "spend", "conversions")] == pytest.approx(expected)
        usual = expected[1] / expected[2]
        assert all(r["cpa_vs_category"] == pytest.approx(r["cpa"] / usual - 1) for r in own if r["conversions"])


def test_plan_moves_spend_toward_low_risk_and_keeps_the_sum(spark):
    day = FIRST + dt.timedelta(28)
    results = [(i, FIRST + dt.timedelta(i % 28), place, "kites", 28.0 * spend / 28, 1) for i, (place, spend) in
               enumerate([("calm", 100.0)] * 28 + [("windy", 300.0)] * 28)]
    results += [results[0], (99, day, "calm", "kites", 1e6, 1), (98, FIRST, "closed", "kites", 0.0, 0)]
    outlook = [("kites", "calm", day, 0.2), ("kites", "windy", day, 0.8), ("kites", "closed", day, 0.1),
               ("kites", "calm", day + dt.timedelta(1), 1.5), ("kites", "windy", day + dt.timedelta(1), None)]
    plan = campaigns.weather_budget_plan(
        spark.createDataFrame(outlook, "category string, location string, fetch_date date, category_risk_index double"),
        spark.createDataFrame(results, CAMPAIGN_RESULTS_SCHEMA), day,
    )
    found = {(r["location"], r["fetch_date"]): (r["usual_spend"], r["planned_spend"]) for r in plan.collect()}
    assert found == {
        ("calm", day): (100.0, pytest.approx(400 * 80 / 140)), ("windy", day): (300.0, pytest.approx(400 * 60 / 140)),
        ("calm", day + dt.timedelta(1)): (100.0, 100.0), ("windy", day + dt.timedelta(1)): (300.0, 300.0),
    }
