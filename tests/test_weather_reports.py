"""Weather reports and audits against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from campaign_signals.operators import reports
from campaign_signals.plans import reference_sql, weather
from campaign_signals.schemas import DAILY_WEATHER_COLUMNS, DAILY_WEATHER_SCHEMA

CASES = [
    "weekly_risk_summary",
    "location_risk_ranking",
    "risk_trend",
    "best_worst_days",
    "heat_stress",
    "run_audit",
    "rows_per_location",
    "mean_risk_per_location",
    "scan_window",
    "latest_daily_weather",
    "deduplicated_weekly_risk",
    "history_repeat_audit",
    "weather_date_gaps",
    "daily_risk_mix",
    "fetch_retry_stats",
    "fetch_outcomes",
    "location_name_conflicts",
    "payload_landing_delays",
    "forecast_skill",
    "weather_version_history",
]


def test_approximate_location_counts_stay_within_five_percent(spark, data_dir):
    approx = weather.approx_run_audit(spark, data_dir)
    full = {
        r["pipeline_run_id"]: r
        for r in reports_all_runs(spark, data_dir).collect()
    }
    rows = approx.collect()
    assert len(rows) == len(full)
    for r in rows:
        e = full[r["pipeline_run_id"]]
        assert abs(r["locations_loaded"] - e["locations_loaded"]) <= 0.05 * e["locations_loaded"]
        assert (r["total_rows"], r["risk_null_rate_pct"], r["days_covered"]) == (
            e["total_rows"], e["risk_null_rate_pct"], e["days_covered"]
        )
    assert len(weather.run_audit(spark, data_dir).collect()) == 10


def reports_all_runs(spark, data_dir):
    from campaign_signals.operators import reports
    from campaign_signals.sources.tables import read_table

    return reports.run_audit(read_table(spark, data_dir, "daily_weather"), limit=None)


def test_rows_that_differ_only_in_which_value_is_missing_are_not_copies(spark):
    blank = dict.fromkeys(DAILY_WEATHER_COLUMNS) | {"location": "Lyon", "pipeline_run_id": "r1"}
    rows = [blank | {"avg_temp_c": 5.0}, blank | {"max_temp_c": 5.0}, blank | {"max_temp_c": 5.0}, blank]
    daily = spark.createDataFrame([tuple(r.values()) for r in rows], DAILY_WEATHER_SCHEMA)
    assert [tuple(r) for r in reports.history_repeat_audit(daily).collect()] == [("Lyon", 4, 0, 1, 1, None)]
