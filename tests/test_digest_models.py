"""Baselines, fitted thresholds and forecasts against plain pandas versions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd

from campaign_signals.plans import digest
from campaign_signals.sources.tables import read_table


def current_frame(spark, data_dir) -> pd.DataFrame:
    rows = digest.latest_metric_snapshot(spark, data_dir).collect()
    return pd.DataFrame([r.asDict() for r in rows])


def thresholds_frame(spark, data_dir) -> dict:
    rows = read_table(spark, data_dir, "anomaly_thresholds").collect()
    latest = {}
    for r in sorted(rows, key=lambda r: (r["updated_at"], r["threshold_id"])):
        latest[(r["client_id"], r["metric"])] = r["threshold"]
    return latest


def threshold_for(table, client, metric):
    return table.get((client, metric), table.get((None, metric), 0.30))


def test_baseline_matches_pandas(spark, data_dir):
    cur = current_frame(spark, data_dir)
    table = thresholds_frame(spark, data_dir)
    values = {
        (r.client_id, r.channel, r.metric, r.period_start): r.value for r in cur.itertuples()
    }
    expected = set()
    for r in cur.itertuples():
        if r.value is None or pd.isna(r.value):
            continue
        priors = [values.get((r.client_id, r.channel, r.metric, r.period_start - dt.timedelta(days=7 * k))) for k in (1, 2, 3, 4)]
        if any(p is None or pd.isna(p) for p in priors):
            continue
        total = sum(Decimal(repr(p)) for p in priors)
        if total == 0:
            continue
        thr = Decimal(repr(threshold_for(table, r.client_id, r.metric)))
        if abs(Decimal(repr(r.value)) * 4 - total) >= thr * abs(total):
            expected.add((r.client_id, r.channel, r.metric, r.period_start))
    got = {
        (r["client_id"], r["channel"], r["metric"], r["period_start"])
        for r in digest.baseline_28day_anomalies(spark, data_dir).collect()
    }
    assert got == expected and len(got) > 0


def test_fitted_thresholds_match_pandas(spark, data_dir):
    deltas = pd.DataFrame([r.asDict() for r in digest.wow_delta(spark, data_dir).collect()])
    deltas = deltas[deltas.delta_pct.notna() & ~deltas.is_stale.astype(bool)]
    stats = deltas.groupby(["client_id", "metric"]).delta_pct.agg(["count", "std"])
    stats["std"] = deltas.groupby(["client_id", "metric"]).delta_pct.std(ddof=0)
    got = {(r["client_id"], r["metric"]): r for r in digest.fit_anomaly_thresholds(spark, data_dir).collect()}
    expected = stats[stats["count"] >= 4]
    assert set(got) == set(expected.index)
    for key, row in expected.iterrows():
        fitted = 2.0 * row["std"]
        assert abs(got[key]["fitted_threshold"] - fitted) < 1e-9
        assert got[key]["weeks_observed"] == row["count"]


def test_forecast_matches_numpy(spark, data_dir):
    cur = current_frame(spark, data_dir)
    cur = cur[cur.value.notna()]
    got = {
        (r["client_id"], r["channel"], r["metric"]): r for r in digest.performance_forecast(spark, data_dir).collect()
    }
    assert len(got) == cur.groupby(["client_id", "channel", "metric"]).ngroups
    for key, series in cur.groupby(["client_id", "channel", "metric"]):
        recent = series[series.period_start > series.period_start.max() - dt.timedelta(days=28)]
        x = np.array([(d - dt.date(1970, 1, 1)).days for d in recent.period_start], dtype=float)
        y = recent.value.to_numpy(dtype=float)
        row = got[key]
        target = (recent.period_start.max() + dt.timedelta(days=7) - dt.date(1970, 1, 1)).days
        if len(recent) >= 2 and np.ptp(x) > 0:
            slope, intercept = np.polyfit(x, y, 1)
            want = intercept + slope * target
            assert row["method"] == "trend"
            assert abs(row["forecast_value"] - want) <= 1e-6 * max(1.0, abs(want))
        else:
            assert row["method"] == "last_value"
            assert row["forecast_value"] == recent.sort_values("period_start").value.iloc[-1]


def test_attribution_matches_pandas(spark, data_dir):
    from campaign_signals.operators import attribution

    snaps = read_table(spark, data_dir, "metric_snapshots")
    rows = read_table(spark, data_dir, "channel_rows")
    cur = pd.DataFrame([r.asDict() for r in attribution.current_metrics(snaps, rows).collect()])
    got = {
        (r["client_id"], r["period_start"], r["channel"]): r
        for r in digest.conversion_share_attribution(spark, data_dir).collect()
    }
    paid = cur[cur.channel.isin(["google_ads", "meta"]) & (cur.metric == "conversions")]
    assert len(got) == len(paid)
    crm = cur[cur.channel == "hubspot"]
    for r in paid.itertuples():
        week = paid[(paid.client_id == r.client_id) & (paid.period_start == r.period_start)]
        total = week.value.sum()
        row = got[(r.client_id, r.period_start, r.channel)]
        if total:
            assert abs(row["conversion_share"] - r.value / total) < 1e-12
            leads = crm[(crm.client_id == r.client_id) & (crm.period_start == r.period_start) & (crm.metric == "leads")]
            if len(leads) and pd.notna(leads.value.iloc[0]):
                assert abs(row["attributed_leads"] - r.value / total * leads.value.iloc[0]) < 1e-6
        else:
            assert row["conversion_share"] is None
