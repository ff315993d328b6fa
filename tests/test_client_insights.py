"""Benchmarks, attribution by journeys and spend pacing against plain versions."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import pandas as pd
import pytest

from campaign_signals.operators import benchmarks, digest, journeys, pacing
from campaign_signals.plans import campaigns, reference_sql
from campaign_signals.schemas import (
    BUDGETS_SCHEMA,
    CHANNEL_ROWS_SCHEMA,
    CONVERSION_EVENTS_SCHEMA,
    METRIC_SNAPSHOTS_SCHEMA,
    TOUCHPOINTS_SCHEMA,
)
from tests.compare import assert_same

NOON = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
FIRST = dt.date(2025, 3, 1)


def snapshot(client, channel, metric, value, start=FIRST, days=7, stale=False):
    return ("run", client, channel, metric, value, start, start + dt.timedelta(days - 1), NOON, stale)


@pytest.mark.parametrize("query", ["client_benchmarks", "campaign_weather_effect"])
def test_query_matches_its_sql(spark, data_dir, query):
    assert assert_same(getattr(campaigns, query)(spark, data_dir), data_dir, reference_sql(query)) > 0


def test_one_large_group_with_ties_is_ranked_exactly(spark):
    chance = random.Random(1)
    values = {f"c{i}": float(chance.randint(0, 40)) for i in range(500)}
    rows = [snapshot(c, "ga4", "bounce_rate", v) for c, v in values.items()]
    rows += [snapshot("c1", "meta", "cpa", 5.0), snapshot("c2", "meta", "cpa", 7.0), snapshot("gone", "meta", "cpa", 1.0)]
    rows += [snapshot("c3", "meta", "cpa", None), snapshot("c4", "meta", "cpa", 9.0)]
    clients = spark.createDataFrame([(c, "EUR" if c != "c4" else "USD") for c in values], "client_id string, currency string")
    found = benchmarks.client_benchmarks(spark.createDataFrame(rows, METRIC_SNAPSHOTS_SCHEMA), clients, partitions=7).collect()
    bounce = {r["client_id"]: r for r in found if r["metric"] == "bounce_rate"}
    assert len(bounce) == 500
    for client, value in values.items():
        row = bounce[client]
        assert (row["clients"], row["median_value"]) == (500, statistics.median(values.values()))
        assert row["lower_share"] == sum(v < value for v in values.values()) / 500
    costs = {r["client_id"]: (r["clients"], r["median_value"], r["lower_share"]) for r in found if r["metric"] == "cpa"}
    assert costs == {"c1": (2, 6.0, 0.0), "c2": (2, 6.0, 0.5), "c4": (1, 9.0, 0.0)}


def plain_steps(touches, conversions) -> dict:
    """Steps between states per client, one contact at a time."""
    events = defaultdict(list)
    for touch, contact, client, channel, at in set(touches):
        if channel:
            events[client, contact].append((at, 0, touch, channel))
    for conversion, contact, client, at, _ in conversions:
        events[client, contact].append((at, 1, conversion, journeys.CONVERTED))
    steps = defaultdict(lambda: defaultdict(int))
    for (client, _), found in events.items():
        state = journeys.START
        for *_, after in sorted(found):
            steps[client][state, after] += 1
            state = journeys.START if after == journeys.CONVERTED else after
    return steps


def walked_effect(steps: dict, removed: str) -> float:
    """Conversions lost without a channel, by following the chain for many steps."""
    def converting(without):
        at, won = {journeys.START: 1.0}, 0.0
        for _ in range(2000):
            after = defaultdict(float)
            for state, share in at.items():
                arrivals = sum(n for (a, b), n in steps.items() if (a if state == journeys.START else b) == state)
                for (a, b), n in steps.items():
                    if a == state and b != without:
                        after[b] += share * n / arrivals
            won += after.pop(journeys.CONVERTED, 0.0)
            at = after
        return won

    return 1 - converting(removed) / converting(None)


def test_attribution_matches_following_each_contact(spark):
    chance = random.Random(2)
    touches, conversions = [], []
    for i in range(900):
        contact = 0 if i % 3 == 0 else chance.randint(1, 60)  # contact 0 is a shared device
        at = NOON + dt.timedelta(seconds=chance.randint(0, 40) * 900)
        touches.append((i, contact, f"client{contact % 2}", chance.choice(["ads", "ads", "mail", "web", None]), at))
    for i in range(120):
        contact = chance.randint(0, 70)
        at = NOON + dt.timedelta(seconds=chance.randint(0, 40) * 900)
        conversions.append((i, contact, f"client{contact % 2}", at, chance.choice([None, 10.0, 25.5])))
    touches += touches[:40]
    found = journeys.channel_attribution(
        spark.createDataFrame(touches, TOUCHPOINTS_SCHEMA), spark.createDataFrame(conversions, CONVERSION_EVENTS_SCHEMA)
    ).collect()
    for client, all_steps in plain_steps(touches, conversions).items():
        rows = {r["channel"]: r for r in found if r["client_id"] == client}
        unseen = all_steps.pop((journeys.START, journeys.CONVERTED), 0)
        assert rows[None]["attributed_conversions"] == unseen > 0
        effects = {c: walked_effect(all_steps, c) for c in ("ads", "mail", "web")}
        own = [c for c in conversions if c[2] == client]
        for channel, effect in effects.items():
            assert rows[channel]["removal_effect"] == pytest.approx(effect, abs=1e-9)
            share = effect / sum(effects.values())
            assert rows[channel]["attributed_conversions"] == pytest.approx(share * (len(own) - unseen))
        assert sum(r["attributed_conversions"] for r in rows.values()) == pytest.approx(len(own))
        assert sum(r["attributed_pipeline_value"] for r in rows.values()) == pytest.approx(sum(c[4] or 0 for c in own))


def test_attribution_without_touches_or_conversions(spark):
    touches = spark.createDataFrame([(1, 1, "a", "ads", NOON)], TOUCHPOINTS_SCHEMA)
    conversions = spark.createDataFrame([(1, 1, "b", NOON, 5.0)], CONVERSION_EVENTS_SCHEMA)
    rows = {tuple(r) for r in journeys.channel_attribution(touches, conversions).collect()}
    assert rows == {("a", "ads", 1, 0.0, 0.0, 0.0), ("b", None, 0, None, 1.0, 5.0)}
    assert journeys.channel_attribution(touches.limit(0), conversions.limit(0)).count() == 0


def test_daily_spend_comes_back_from_its_weeks(spark):
    chance = random.Random(4)
    spend = {FIRST + dt.timedelta(i): round(chance.uniform(50, 150), 2) for i in range(45)}
    starts = [d for d in spend if d + dt.timedelta(6) in spend]
    rows = [snapshot("c", "meta", "spend", sum(spend[d + dt.timedelta(k)] for k in range(7)), d) for d in starts]
    rows += [snapshot("c", "meta", "spend", 1e9, FIRST, stale=True), snapshot("c", "ga4", "sessions", 5.0)]
    # One week is also known by the day, in two versions.
    single = [(i, "run", "c", "meta", "spend", FIRST + dt.timedelta(10 + i % 7), v, NOON + dt.timedelta(hours=h))
              for h, scale in ((0, 2), (1, 1)) for i in range(7)
              for v in [spend[FIRST + dt.timedelta(10 + i % 7)] * scale]]
    current, channel_rows = spark.createDataFrame(rows, METRIC_SNAPSHOTS_SCHEMA), spark.createDataFrame(single, CHANNEL_ROWS_SCHEMA)
    days = pacing.daily_spend(current, channel_rows)
    found = {r["day"]: r["spend"] for r in days.collect()}
    assert found == pytest.approx(spend, abs=0.01)
    budgets = [(1, "c", "meta", FIRST, 9.0, NOON), (2, "c", "meta", FIRST, 4000.0, NOON + dt.timedelta(1)),
               (3, "c", "google_ads", FIRST, 0.0, NOON), (4, "c", "meta", dt.date(2025, 5, 1), 1.0, NOON)]
    as_of = dt.date(2025, 3, 20)
    pace = {r["channel"]: r for r in pacing.spend_pacing(days, spark.createDataFrame(budgets, BUDGETS_SCHEMA), as_of).collect()}
    spent = sum(v for d, v in spend.items() if d <= as_of)
    recent = sum(v for d, v in spend.items() if as_of - dt.timedelta(7) < d <= as_of) / 7
    assert (pace["meta"]["budget"], pace["meta"]["known_days"]) == (4000.0, 20)
    assert pace["meta"]["spent"] == pytest.approx(spent, abs=0.1)
    assert pace["meta"]["pace"] == pytest.approx((spent + 11 * recent) / 4000, abs=1e-4)
    assert pace["google_ads"]["pace"] is None and pace["google_ads"]["spent"] is None and len(pace) == 2


def test_days_without_a_choice_are_even():
    week = pd.DataFrame({"period_start": [FIRST], "period_end": [FIRST + dt.timedelta(6)], "value": [70.0]})
    assert pacing.fit_days(week)["spend"].tolist() == pytest.approx([10.0] * 7)


def test_very_large_ad_costs_are_added_up(spark):
    rows = [(i, "run", "c", "google_ads", "cost_micros", FIRST + dt.timedelta(i), v, NOON + dt.timedelta(7))
            for i, v in enumerate([1.5e15, 2e14, 0.5, None])]
    found = digest.normalize_channel_metrics(spark.createDataFrame(rows, CHANNEL_ROWS_SCHEMA)).where("metric = 'spend'")
    assert found.first()["value"] == pytest.approx(1.7e9, rel=1e-15)
    too_large = spark.createDataFrame([(9, "run", "c", "google_ads", "cost_micros", FIRST, 1e20, NOON + dt.timedelta(7))], CHANNEL_ROWS_SCHEMA)
    with pytest.raises(Exception, match="too large to add up"):
        digest.normalize_channel_metrics(too_large).collect()
