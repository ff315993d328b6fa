"""Physical plans: pruning, pushdown, pre-shuffle limits and no Python in reports."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from campaign_signals.operators import reports
from campaign_signals.plans import digest, versions, weather
from campaign_signals.sinks import tables
from campaign_signals.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def test_window_scan_prunes_date_partitions(spark, small_dir, scratch):
    spec = tables.daily_weather_table(f"{scratch}/daily")
    tables.append(read_table(spark, small_dir, "daily_weather"), spec)
    stored = tables.read(spark, spec)
    plan = plan_text(reports.scan_window(stored, dt.date(2025, 6, 29), "last_14_days"))
    assert "PartitionFilters: [isnotnull(fetch_date" in plan and "2025-06-15" in plan


def test_reports_push_filters_and_prune_columns(spark, small_dir):
    plan = plan_text(weather.heat_stress(spark, small_dir, as_of="2025-06-29"))
    assert "PushedFilters: [IsNotNull(fetch_date), GreaterThanOrEqual(fetch_date,2025-05-30)]" in plan
    assert "ReadSchema: struct<fetch_date:date,location:string,max_temp_c:double>" in plan


def test_top_three_is_limited_before_the_shuffle(spark, small_dir):
    plan = plan_text(weather.best_worst_days(spark, small_dir, as_of="2025-06-29"))
    assert "WindowGroupLimit" in plan


def physical_plan(df) -> str:
    return plan_text(df).split("== Physical Plan ==")[1]


def test_version_spans_shuffle_whole_rows_once(spark, small_dir):
    plan = physical_plan(versions.version_spans(read_table(spark, small_dir, "daily_weather")))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan


def test_repeat_audit_shuffles_no_whole_rows(spark, small_dir):
    plan = physical_plan(weather.history_repeat_audit(spark, small_dir))
    assert "Join" not in plan
    assert not [line for line in plan.splitlines() if "Exchange" in line and "windspeed_kmh" in line]


def test_latest_versions_are_sorted_in_tasks_of_bounded_size(spark, small_dir):
    plan = physical_plan(weather.latest_daily_weather(spark, small_dir))
    below_first_sort = plan[plan.rindex("Sort ["):]
    assert "REBALANCE_PARTITIONS_BY_COL" in below_first_sort


def test_latest_versions_hold_each_column_once(spark, small_dir):
    plan = physical_plan(weather.latest_daily_weather(spark, small_dir))
    partial = next(line for line in reversed(plan.splitlines()) if "partial_max" in line)
    assert partial.split("output=")[0].count("windspeed_kmh") == 2  # the name and the value, in one struct


def test_forecasts_are_not_sorted_to_meet_their_final_versions(spark, small_dir):
    plan = physical_plan(weather.forecast_skill(spark, small_dir))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "query",
    [
        weather.weekly_risk_summary,
        weather.risk_trend,
        weather.best_worst_days,
        weather.location_risk_ranking,
        weather.payload_violations,
        weather.flatten_daily_weather,
        digest.normalize_channel_metrics,
        digest.flag_anomalies,
        digest.client_digest,
    ],
)
def test_no_python_evaluation(spark, small_dir, query):
    plan = plan_text(query(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
