"""Rounding and date helpers against Python's own arithmetic."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from campaign_signals.functions.dates import sunday_on_or_before, utc_date, week_start
from campaign_signals.functions.rounding import div_round_half_away, python_round
from campaign_signals.functions.risk import risk_category, risk_index, temp_midpoint, temp_range


def test_python_round_matches_python_on_random_and_tie_values(spark):
    rng = random.Random(7)
    values = [rng.uniform(-1000, 1000) for _ in range(3000)]
    values += [i / 1000 + 0.0005 for i in range(-2000, 2000)]  # values near three-place ties
    values += [2.675, 0.125, 0.375, -2.675, 1.005, 0.0, -0.0, 1e15 + 0.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", python_round(F.col("x"), 2).alias("r2"), python_round(F.col("x"), 3).alias("r3")).collect()
    for r in rows:
        assert r["r2"] == round(r["x"], 2), r
        assert r["r3"] == round(r["x"], 3), r


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=6),
    st.integers(min_value=0, max_value=3),
)
def test_exact_mean_rounds_half_away_from_zero(spark, micros, places):
    values = [Decimal(m) / Decimal(1000) for m in micros]
    df = spark.createDataFrame([(str(v),) for v in values], "v string").select(
        F.col("v").cast("decimal(18,6)").alias("v")
    )
    got = df.agg(div_round_half_away(F.sum("v"), F.count("v"), places).alias("m")).first()["m"]
    exact = sum(values) / len(values)
    quantum = Decimal(1).scaleb(-places)
    sign = -1 if exact < 0 else 1
    want = float(sign * abs(exact).quantize(quantum, rounding=ROUND_HALF_UP))
    assert got == want


def test_weeks_start_on_sunday_and_utc_dates(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(30)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    for r in df.select("d", week_start(F.col("d")).alias("w")).collect():
        assert r["w"] == sunday_on_or_before(r["d"]) and r["w"].weekday() == 6
    ts = dt.datetime(2025, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    row = spark.createDataFrame([(ts,)], "t timestamp").select(utc_date(F.col("t")).alias("d")).first()
    assert row["d"] == dt.date(2025, 1, 1)


def test_risk_expressions_keep_nulls(spark):
    rows = [(34.1, 24.0, 10.0, 12.0), (None, 24.0, 10.0, 12.0), (30.0, 15.0, None, 60.0), (40.0, 10.0, 100.0, 120.0)]
    df = spark.createDataFrame(rows, "tmax double, tmin double, prob double, wind double")
    out = df.select(
        temp_range(F.col("tmax"), F.col("tmin")).alias("rng"),
        temp_midpoint(F.col("tmax"), F.col("tmin")).alias("mid"),
    ).withColumn("risk", risk_index(F.col("rng"), F.lit(None).cast("double"), F.lit(1.0)))
    got = out.collect()
    assert got[0]["rng"] == 10.1 and got[0]["mid"] == 29.05
    assert got[1]["rng"] is None and got[1]["mid"] is None
    assert all(r["risk"] is None for r in got)
    full = df.select(
        risk_index(temp_range(F.col("tmax"), F.col("tmin")), F.col("prob"), F.col("wind")).alias("risk")
    ).withColumn("cat", risk_category(F.col("risk"))).collect()
    assert [r["risk"] for r in full] == [0.292, None, None, 1.0]
    assert [r["cat"] for r in full] == ["LOW", None, None, "HIGH"]


def test_name_folding_matches_python(spark):
    import datetime as _dt

    from campaign_signals.operators.locations import location_name_conflicts
    from campaign_signals.schemas import LOCATIONS_SCHEMA

    # Made-up place names with stray, doubled and non-space white space.
    names = ["Pune City", "pune  city", " Pune City", "Pune\u00a0City", "Delhi", "Delhi\t", "Agra", "AGRA", "Goa"]
    added = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)
    rows = [(i, n, 1.0, 2.0, "India", "Asia/Kolkata", added) for i, n in enumerate(names)]
    got = {
        r["location_id"]: (r["folded_name"], r["duplicates"], r["untidy"])
        for r in location_name_conflicts(spark.createDataFrame(rows, LOCATIONS_SCHEMA)).collect()
    }
    folded = [" ".join(n.split()).lower() for n in names]
    expected = {}
    for i, n in enumerate(names):
        dupes = folded.count(folded[i])
        untidy = n != " ".join(n.split()) or any(c.isspace() and c != " " for c in n)
        if dupes > 1 or untidy:
            expected[i] = (folded[i], dupes, untidy)
    assert got == expected
