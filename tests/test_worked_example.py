"""The six reports on a worked five-day series, and their edge cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from campaign_signals.operators import flatten, reports
from campaign_signals.schemas import DAILY_WEATHER_SCHEMA

AS_OF = dt.date(2025, 9, 17)
CLOCK = dt.datetime(2025, 9, 17, 4, 15, tzinfo=dt.timezone.utc)
HIGH_SIGNAL = "HIGH — consider digital-first mix"


# Five autumn days, made up for these tests; the 14th is a Sunday.
STORM_WEEK = {
    "time": ["2025-09-11", "2025-09-12", "2025-09-13", "2025-09-14", "2025-09-15"],
    "temperature_2m_max": [21.4, 36.2, 40.3, 27.5, 24.0],
    "temperature_2m_min": [12.9, 19.7, 24.1, 18.0, 15.5],
    "precipitation_sum": [0.0, 0.4, 7.8, 12.6, 3.1],
    "precipitation_probability_max": [5, 35, 80, 95, 60],
    "windspeed_10m_max": [18.0, 41.5, 52.0, 63.5, 30.0],
    "weathercode": [2, 3, 63, 65, 61],
}


def _rows(spark, specs):
    """Stored rows from (date, risk, max_temp, run) tuples; other measures fixed."""
    out = []
    for day, risk, tmax, run in specs:
        category = None if risk is None else "HIGH" if risk >= 0.7 else "MEDIUM" if risk >= 0.4 else "LOW"
        out.append(
            (day, "P", "India", 1.0, 2.0, 30.0, tmax, 20.0, 10.0, 1.0, 50.0, 10.0, 1.0, risk, category, run, CLOCK)
        )
    return spark.createDataFrame(out, DAILY_WEATHER_SCHEMA)


def test_bands_and_open_window(spark):
    d = AS_OF
    specs = [
        (d, 0.30, 30.0, "r"),
        (d, 0.399, 30.0, "r"),
        (d, 0.695, 30.0, "r"),
        (d - dt.timedelta(days=31), 0.9, 30.0, "r"),
        (d - dt.timedelta(days=30), 0.9, 30.0, "r"),
        (d + dt.timedelta(days=3), 0.1, 30.0, "r"),
    ]
    rows = reports.weekly_risk_summary(_rows(spark, specs), d).collect()
    total = {k: sum(r[k] for r in rows) for k in ("high_risk_days", "medium_risk_days", "low_risk_days")}
    assert total == {"high_risk_days": 1, "medium_risk_days": 0, "low_risk_days": 1}
    assert sum(r["total_days"] for r in reports.heat_stress(_rows(spark, specs), d).collect()) == 5


def test_equal_means_share_a_rank(spark):
    specs = [(AS_OF, 0.5, 30.0, "r")]
    rows = _rows(spark, specs)
    other = rows.replace("P", "Q", subset=["location"])
    low = rows.replace("P", "R", subset=["location"]).replace(0.5, 0.2, subset=["campaign_risk_index"])
    ranks = {r["location"]: r["risk_rank"] for r in reports.location_risk_ranking(rows.union(other).union(low), AS_OF).collect()}
    assert ranks == {"P": 1, "Q": 1, "R": 3}


def test_close_means_do_not_tie(spark):
    """0.001 / 1100 and 0.001 / 1101 differ only from the tenth decimal on."""
    zeros = lambda n, place: _rows(spark, [(AS_OF, 0.0, 30.0, "r")]).replace("P", place, subset=["location"]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(n - 1)))
    ).drop("copy")
    one = _rows(spark, [(AS_OF, 0.001, 30.0, "r")])
    rows = zeros(1100, "P").union(one).union(zeros(1101, "Q")).union(one.replace("P", "Q", subset=["location"]))
    ranks = {r["location"]: r["risk_rank"] for r in reports.location_risk_ranking(rows, AS_OF).collect()}
    assert ranks == {"P": 1, "Q": 2}


def test_large_values_stay_in_the_mean(spark):
    rows = _rows(spark, [(AS_OF, 0.5, 30.0, "r"), (AS_OF, 0.5, 30.0, "r")]).withColumn("precipitation_mm", F.lit(3e12))
    (week,) = reports.weekly_risk_summary(rows, AS_OF).collect()
    assert week["total_rainfall_mm"] == 6e12


def test_change_after_a_missing_day(spark):
    d = AS_OF
    specs = [(d - dt.timedelta(days=3), 0.2, 30.0, "r"), (d, 0.5, 30.0, "r")]
    rows = sorted(reports.risk_trend(_rows(spark, specs), d).collect(), key=lambda r: r["fetch_date"])
    assert [r["risk_delta_vs_yesterday"] for r in rows] == [None, 0.3]


def test_heat_limits_are_inclusive(spark):
    d = AS_OF
    specs = [(d, 0.2, 35.0, "r"), (d, 0.2, 40.0, "r"), (d, 0.2, 30.0, "r"), (d, 0.2, 30.0, "r")]
    (row,) = reports.heat_stress(_rows(spark, specs), d).collect()
    assert (row["heat_stress_days"], row["extreme_heat_days"], row["heat_stress_pct"]) == (2, 1, 50.0)
    assert row["campaign_mix_signal"] == HIGH_SIGNAL
    quarter = specs[:1] + [(d, 0.2, 30.0, "r")] * 3
    (row,) = reports.heat_stress(_rows(spark, quarter), d).collect()
    assert row["campaign_mix_signal"] == "MODERATE — monitor outdoor performance"


def test_date_gaps_list_each_missing_day(spark):
    d0 = dt.date(2026, 5, 1)
    specs = [(d0, 0.2, 30.0, "r1"), (d0 + dt.timedelta(days=1), 0.2, 30.0, "r1"), (d0 + dt.timedelta(days=4), 0.2, 30.0, "r2")]
    rows = _rows(spark, specs)
    lone = rows.limit(1).replace("P", "Q", subset=["location"])
    gaps = sorted((r["location"], r["missing_date"]) for r in reports.weather_date_gaps(rows.union(lone)).collect())
    assert gaps == [("P", d0 + dt.timedelta(days=2)), ("P", d0 + dt.timedelta(days=3))]


def test_scan_window_modes(spark):
    # 2025-09-17 is a Wednesday, so this week starts on Sunday 2025-09-14.
    days = [AS_OF + dt.timedelta(days=k) for k in (-31, -30, -15, -14, -4, -3, 0, 5)]
    rows = _rows(spark, [(d, 0.2, 30.0, "r") for d in days])
    kept = {
        mode: sorted(r["fetch_date"] for r in reports.scan_window(rows, AS_OF, mode).collect())
        for mode in ("last_30_days", "last_14_days", "this_week")
    }
    assert kept["last_30_days"] == days[1:]
    assert kept["last_14_days"] == days[3:]
    assert kept["this_week"] == days[5:]
    with pytest.raises(ValueError):
        reports.scan_window(rows, AS_OF, "last_year")


def test_mean_risk_labels(spark):
    specs = [(AS_OF, 0.4, 30.0, "r1"), (AS_OF, 0.5, 30.0, "r1"), (AS_OF, None, 30.0, "r2")]
    got = {r["pipeline_run_id"]: (r["mean_risk"], r["risk_label"]) for r in reports.mean_risk_per_location(_rows(spark, specs)).collect()}
    assert got == {"r1": (0.45, "0.450"), "r2": (None, "N/A")}
    totals = {
        (r["pipeline_run_id"], r["is_total"]): r["rows"] for r in reports.rows_per_location(_rows(spark, specs)).collect()
    }
    assert totals == {("r1", False): 2, ("r1", True): 2, ("r2", False): 1, ("r2", True): 1}


def test_all_null_groups(spark):
    specs = [(AS_OF, None, None, "r"), (AS_OF, None, None, "r")]
    rows = _rows(spark, specs).withColumn("location", F.lit(None).cast("string"))
    (week,) = reports.weekly_risk_summary(rows, AS_OF).collect()
    assert (week["location"], week["avg_risk_score"], week["high_risk_days"], week["low_risk_days"]) == (None, None, 0, 0)
    (heat,) = reports.heat_stress(rows, AS_OF).collect()
    assert (heat["total_days"], heat["heat_stress_days"], heat["heat_stress_pct"], heat["peak_temp_c"]) == (2, 0, 0.0, None)
    assert heat["campaign_mix_signal"] == "LOW — outdoor conditions acceptable"
    (audit,) = reports.run_audit(rows).collect()
    assert (audit["locations_loaded"], audit["location_coverage"], audit["risk_null_rate_pct"]) == (
        0, "WARNING — only 0/5 locations", 100.0
    )
