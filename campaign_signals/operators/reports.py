"""Campaign risk reports over the ``daily_weather`` fact table.

Every report is a function from a DataFrame of stored daily rows to a result
DataFrame. The reports use the rows they are given: the fact table is
append-only and each run stores its whole 14-day window, so a day appears once
per run that covered it. Apply :func:`latest_daily_weather` first to count one
version per location and day.

Date windows have no upper bound: "the last 30 days" keeps forecasts beyond
``as_of`` as well. ``as_of`` stands in for "today" so that a report can be
re-run for any date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_signals.functions.dates import (
    end_of_day_utc,
    sunday_on_or_before,
    to_date_value,
    to_utc_instant,
    ts_lit,
    utc_date,
    week_start,
)
from campaign_signals.functions.rounding import (
    WIDE_DECIMAL,
    div_round_half_away,
    exact,
    mean_from_parts,
    mean_parts,
    pct_half_away,
    python_round,
    round_half_away,
    quotient_order,
    sum_half_away,
)
from campaign_signals.operators.ranking import rank_descending
from campaign_signals.schemas import DAILY_TIEBREAK_COLUMNS, DAILY_WEATHER_COLUMNS

def _risk() -> Column:
    return F.col("campaign_risk_index")

# Text of the campaign-mix signal by share of hot days (the dash is U+2014).
HEAT_SIGNAL_HIGH = "HIGH — consider digital-first mix"
HEAT_SIGNAL_MODERATE = "MODERATE — monitor outdoor performance"
HEAT_SIGNAL_LOW = "LOW — outdoor conditions acceptable"

WINDOW_MODES = {"last_30_days": 30, "last_14_days": 14, "this_week": None}


def default_as_of(daily: DataFrame) -> dt.date:
    """UTC date of the latest load in ``daily`` (one small aggregate)."""
    row = daily.agg(F.max(utc_date(F.col("ingested_at"))).alias("d")).first()
    if row is None or row["d"] is None:
        return dt.datetime.now(dt.timezone.utc).date()
    return row["d"]


def window_start(as_of: dt.date | str, mode: str) -> dt.date:
    """First date of a report window: 30 or 14 days back, or this week's Sunday."""
    day = to_date_value(as_of)
    if mode not in WINDOW_MODES:
        raise ValueError(f"unknown window mode {mode!r}; use one of {sorted(WINDOW_MODES)}")
    back = WINDOW_MODES[mode]
    if back is None:
        return sunday_on_or_before(day)
    return day - dt.timedelta(days=back)


def scan_window(daily: DataFrame, as_of: dt.date | str, mode: str = "last_30_days") -> DataFrame:
    """Stored rows from the window's first date onward, all columns unchanged.

    The literal bound reaches the Parquet scan as a pushed filter, and as a
    partition filter when the table is partitioned by ``fetch_date``.
    """
    start = window_start(as_of, mode)
    return daily.where(F.col("fetch_date") >= F.lit(start)).select(*DAILY_WEATHER_COLUMNS)


def _risk_bands() -> list[Column]:
    # Report bands: high >= 0.70, medium 0.40..0.69, low < 0.30. Values between
    # the bands (e.g. 0.35 or 0.695) are counted in none of them.
    return [
        F.count_if(_risk() >= F.lit(0.70)).cast(T.LongType()).alias("high_risk_days"),
        F.count_if(_risk().between(F.lit(0.40), F.lit(0.69))).cast(T.LongType()).alias("medium_risk_days"),
        F.count_if(_risk() < F.lit(0.30)).cast(T.LongType()).alias("low_risk_days"),
    ]


def weekly_summary_rows(rows: DataFrame) -> DataFrame:
    """Per location and Sunday-started week: risk, weather and risk-day counts."""
    agg = rows.groupBy(F.col("location"), week_start(F.col("fetch_date")).alias("week_start")).agg(
        *mean_parts(_risk(), "risk"),
        *mean_parts(F.col("avg_temp_c"), "temp"),
        *mean_parts(F.col("precipitation_prob"), "prob"),
        sum_half_away(F.col("precipitation_mm"), 1).alias("total_rainfall_mm"),
        *_risk_bands(),
    )
    return agg.select(
        "location",
        "week_start",
        mean_from_parts("risk", 3).alias("avg_risk_score"),
        mean_from_parts("temp", 1).alias("avg_temp_c"),
        mean_from_parts("prob", 1).alias("avg_precip_prob_pct"),
        "total_rainfall_mm",
        "high_risk_days",
        "medium_risk_days",
        "low_risk_days",
    )


def weekly_risk_summary(daily: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Weekly risk per location over the last 30 days (and any later dates)."""
    rows = scan_window(daily, as_of, "last_30_days")
    return weekly_summary_rows(rows).orderBy(
        F.col("week_start").desc(), F.col("avg_risk_score").desc_nulls_last(), F.col("location")
    )


def location_risk_ranking(daily: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Rank locations by this week's mean risk (1, 1, 3 on ties; null means last).

    "Dominant" category is that of the single riskiest day, not the most
    frequent one. The rank is over the exact unrounded mean, computed over
    range partitions of the distinct means (no single task sees every
    location).
    """
    rows = scan_window(daily, as_of, "this_week")
    agg = rows.groupBy("location").agg(
        *mean_parts(_risk(), "risk"),
        *mean_parts(F.col("avg_temp_c"), "temp"),
        *mean_parts(F.col("precipitation_prob"), "prob"),
        *mean_parts(F.col("windspeed_kmh"), "wind"),
        sum_half_away(F.col("precipitation_mm"), 1).alias("total_rainfall_mm"),
        F.max_by(F.col("risk_category"), _risk()).alias("dominant_risk_category"),
    )
    ranked = rank_descending(agg, quotient_order(F.col("risk__sum"), F.col("risk__n")), "risk_rank")
    return ranked.select(
        "location",
        mean_from_parts("risk", 3).alias("avg_risk_this_week"),
        mean_from_parts("temp", 1).alias("avg_temp_c"),
        mean_from_parts("prob", 1).alias("avg_rain_probability_pct"),
        "total_rainfall_mm",
        mean_from_parts("wind", 1).alias("avg_windspeed_kmh"),
        "dominant_risk_category",
        "risk_rank",
    ).orderBy("risk_rank", "location")


def risk_trend(daily: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Daily rows of the last 14 days with a 3-row rolling mean and a change.

    Rows of a location are ordered by (fetch_date, ingested_at, pipeline_run_id),
    then by their remaining columns, so different rows of one run and day keep a
    repeatable order;
    both figures count stored rows, not days, and the date filter applies first.

    A window over a whole location would put the busiest location into one
    task. Instead the rows are windowed per (location, fetch_date), and the two
    rows preceding each day's first rows come from a small table holding the
    last two risks of every (location, fetch_date), itself windowed per location
    over one row per day. The join back reuses the partitioning by
    (location, fetch_date), so the row-level data is shuffled once.
    """
    rows = scan_window(daily, as_of, "last_14_days")
    day_key = ["location", "fetch_date"]
    within = Window.partitionBy(*day_key).orderBy("ingested_at", "pipeline_run_id", *DAILY_TIEBREAK_COLUMNS)
    ranked = (
        rows.withColumn("_rn", F.row_number().over(within))
        .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(*day_key)))
        .withColumn("_lag1", F.lag(_risk(), 1).over(within))
        .withColumn("_lag2", F.lag(_risk(), 2).over(within))
    )
    tails = ranked.where(F.col("_rn") >= F.col("_cnt") - 1).groupBy(*day_key).agg(
        F.max(F.when(F.col("_rn") == F.col("_cnt"), _risk())).alias("_last"),
        F.max(F.when(F.col("_rn") == F.col("_cnt") - 1, _risk())).alias("_second"),
        F.max("_cnt").alias("_cnt"),
    )
    by_day = Window.partitionBy("location").orderBy("fetch_date")
    carry = tails.select(
        *day_key,
        F.lag("_last", 1).over(by_day).alias("_prev1"),
        F.when(F.lag("_cnt", 1).over(by_day) >= 2, F.lag("_second", 1).over(by_day))
        .otherwise(F.lag("_last", 2).over(by_day))
        .alias("_prev2"),
    )
    joined = ranked.join(carry, on=day_key, how="left")
    prev1 = F.when(F.col("_rn") == 1, F.col("_prev1")).otherwise(F.col("_lag1"))
    prev2 = (
        F.when(F.col("_rn") == 1, F.col("_prev2"))
        .when(F.col("_rn") == 2, F.col("_prev1"))
        .otherwise(F.col("_lag2"))
    )
    window_values = [exact(_risk()), exact(prev1), exact(prev2)]
    total = F.aggregate(
        F.filter(F.array(*window_values), lambda v: v.isNotNull()),
        F.lit(0).cast(WIDE_DECIMAL),
        lambda acc, v: acc + v,
    )
    n = F.size(F.filter(F.array(*window_values), lambda v: v.isNotNull()))
    delta = exact(_risk()).cast(WIDE_DECIMAL) - exact(prev1).cast(WIDE_DECIMAL)
    return joined.select(
        "location",
        "fetch_date",
        "campaign_risk_index",
        "risk_category",
        "avg_temp_c",
        "precipitation_prob",
        "precipitation_mm",
        "windspeed_kmh",
        div_round_half_away(total, n, 3).alias("risk_3day_rolling_avg"),
        round_half_away(delta, 3).alias("risk_delta_vs_yesterday"),
    ).orderBy(F.col("location"), F.col("fetch_date").desc())


_DAY_STRUCT = ["fetch_date", "campaign_risk_index", "risk_category"]


def _top3(rows: DataFrame, descending: bool) -> DataFrame:
    """Up to three rows per location by risk; the ``<= 3`` filter on the rank is
    applied per map task before the shuffle (window group limit), so a busy
    location sends at most three rows per task across the network."""
    risk_order = _risk().desc() if descending else _risk().asc()
    w = Window.partitionBy("location").orderBy(risk_order, "fetch_date", "pipeline_run_id")
    return (
        rows.withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") <= 3)
        .select("location", F.lit(descending).alias("_worst"), "_pos", *_DAY_STRUCT)
    )


def best_worst_days(daily: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The three riskiest and three safest scored days per location, last 30 days."""
    rows = scan_window(daily, as_of, "last_30_days").where(_risk().isNotNull())
    picked = _top3(rows, True).unionByName(_top3(rows, False))
    element = F.struct(
        F.col("_pos"), F.struct(*[F.col(c) for c in _DAY_STRUCT]).alias("day")
    )
    grouped = picked.groupBy("location").agg(
        F.array_sort(F.collect_list(F.when(F.col("_worst"), element))).alias("_w"),
        F.array_sort(F.collect_list(F.when(~F.col("_worst"), element))).alias("_b"),
    )
    return grouped.select(
        "location",
        F.transform("_w", lambda e: e["day"]).alias("top_3_worst_days"),
        F.transform("_b", lambda e: e["day"]).alias("top_3_best_days"),
    ).orderBy("location")


def heat_stress(daily: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Hot-day counts, their share and a campaign-mix signal per location."""
    rows = scan_window(daily, as_of, "last_30_days")
    tmax = F.col("max_temp_c")
    agg = rows.groupBy("location").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("total_days"),
        F.count_if(tmax >= F.lit(35.0)).cast(T.LongType()).alias("heat_stress_days"),
        F.count_if(tmax >= F.lit(40.0)).cast(T.LongType()).alias("extreme_heat_days"),
        round_half_away(F.max(exact(tmax)), 1).alias("peak_temp_c"),
        *mean_parts(tmax, "tmax"),
    )
    heat, total = F.col("heat_stress_days"), F.col("total_days")
    # The signal tests the unrounded share, on exact integers.
    signal = (
        F.when(heat * 2 >= total, F.lit(HEAT_SIGNAL_HIGH))
        .when(heat * 4 >= total, F.lit(HEAT_SIGNAL_MODERATE))
        .otherwise(F.lit(HEAT_SIGNAL_LOW))
    )
    return agg.select(
        "location",
        "total_days",
        "heat_stress_days",
        "extreme_heat_days",
        pct_half_away(heat, total, 1).alias("heat_stress_pct"),
        "peak_temp_c",
        mean_from_parts("tmax", 1).alias("avg_max_temp_c"),
        signal.alias("campaign_mix_signal"),
    ).orderBy(F.col("heat_stress_pct").desc_nulls_last(), F.col("location"))


def coverage_label(locations: Column, expected_locations: int) -> Column:
    # Coverage label; the dash is U+2014.
    return F.when(
        locations < F.lit(expected_locations),
        F.concat(
            F.lit("WARNING — only "),
            locations.cast("string"),
            F.lit(f"/{expected_locations} locations"),
        ),
    ).otherwise(F.lit("OK"))


def run_audit_rows(daily: DataFrame, expected_locations: int = 5, approximate: bool = False) -> DataFrame:
    """Per-run coverage, size and null rates over every run in ``daily``.

    With ``approximate`` the distinct location count is a HyperLogLog++
    estimate (1% relative standard error), which needs no second aggregation
    stage keyed by (run, location).
    """
    if approximate:
        loaded = F.approx_count_distinct("location", rsd=0.01)
    else:
        loaded = F.count_distinct("location")
    per_run = daily.groupBy("pipeline_run_id").agg(
        F.min("ingested_at").alias("first_ingest"),
        loaded.cast(T.LongType()).alias("locations_loaded"),
        F.count(F.lit(1)).cast(T.LongType()).alias("total_rows"),
        F.count_if(_risk().isNull()).cast(T.LongType()).alias("risk_nulls"),
        F.count_if(F.col("precipitation_mm").isNull()).cast(T.LongType()).alias("precip_nulls"),
        F.min("fetch_date").alias("earliest_fetch_date"),
        F.max("fetch_date").alias("latest_fetch_date"),
    )
    return audit_figures(per_run, expected_locations)


def audit_figures(per_run: DataFrame, expected_locations: int) -> DataFrame:
    """The audit's columns from each run's counts and dates, and its ``first_ingest`` to order by."""
    return per_run.select(
        "pipeline_run_id",
        utc_date(F.col("first_ingest")).alias("run_date"),
        "locations_loaded",
        coverage_label(F.col("locations_loaded"), expected_locations).alias("location_coverage"),
        "total_rows",
        pct_half_away(F.col("risk_nulls"), F.col("total_rows"), 1).alias("risk_null_rate_pct"),
        pct_half_away(F.col("precip_nulls"), F.col("total_rows"), 1).alias("precip_null_rate_pct"),
        "earliest_fetch_date",
        "latest_fetch_date",
        (F.datediff("latest_fetch_date", "earliest_fetch_date") + 1)
        .cast(T.LongType())
        .alias("days_covered"),
        "first_ingest",
    )


def most_recent_runs(audited: DataFrame, limit: int | None) -> DataFrame:
    """Audited runs from the latest on, at most ``limit`` of them."""
    ordered = audited.orderBy(
        F.col("run_date").desc_nulls_last(),
        F.col("first_ingest").desc_nulls_last(),
        F.col("pipeline_run_id"),
    )
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered.drop("first_ingest")


def run_audit(daily: DataFrame, expected_locations: int = 5, limit: int | None = 10) -> DataFrame:
    """Coverage, size and null rates of the most recent load runs (ten by default)."""
    return most_recent_runs(run_audit_rows(daily, expected_locations), limit)


def approx_run_audit(daily: DataFrame, expected_locations: int = 5) -> DataFrame:
    """Per-run audit of every run with an approximate distinct location count."""
    return run_audit_rows(daily, expected_locations, approximate=True).drop("first_ingest")


def rows_per_location(daily: DataFrame) -> DataFrame:
    """Row count per run and location, plus a total row per run (one rollup)."""
    rolled = daily.rollup("pipeline_run_id", "location").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("rows"),
        F.grouping("location").alias("_g_loc"),
        F.grouping("pipeline_run_id").alias("_g_run"),
    )
    return rolled.where(F.col("_g_run") == 0).select(
        "pipeline_run_id",
        F.when(F.col("_g_loc") == 0, F.col("location")).alias("location"),
        (F.col("_g_loc") == 1).alias("is_total"),
        "rows",
    )


def mean_risk_per_location(daily: DataFrame) -> DataFrame:
    """Mean risk per run and location with a three-decimal label or ``N/A``."""
    agg = daily.groupBy("pipeline_run_id", "location").agg(F.avg(_risk()).alias("_mean"))
    mean = F.col("_mean")
    # Written as Python's "%.3f" writes the double mean: from its exact binary value.
    # format_string turns a null into the text "nul", so test for null first.
    label = F.when(mean.isNotNull(), F.format_string("%.3f", python_round(mean, 3))).otherwise(F.lit("N/A"))
    return agg.select(
        "pipeline_run_id", "location", mean.alias("mean_risk"), label.alias("risk_label")
    )


def latest_daily_weather(daily: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The version of each (location, fetch_date) current at ``as_of``.

    The latest ``ingested_at`` wins, then the greatest run id; different rows
    that still tie are ordered by their remaining columns, so the pick is
    repeatable. One aggregation takes the greatest of the rows, their columns
    in that order: it merges partially before the last shuffle, so a
    location-day stored by many runs never gathers all its versions in one
    place, and it holds each column once.

    That merge sorts the rows of its task. The rows are therefore first dealt
    into tasks of the advisory size, whatever the size of the files, by place and
    week: days that one load stored together stay together and compress well.
    """
    rows = daily.where(F.col("location").isNotNull() & F.col("fetch_date").isNotNull())
    if as_of is not None:
        rows = rows.where(F.col("ingested_at") <= ts_lit(to_utc_instant(as_of)))
    by_week = rows.select(*DAILY_WEATHER_COLUMNS, week_start(F.col("fetch_date")).alias("_week"))
    dealt = by_week.hint("rebalance", "location", "_week")
    latest = dealt.groupBy("location", "fetch_date").agg(
        F.max(F.struct("ingested_at", "pipeline_run_id", *DAILY_TIEBREAK_COLUMNS)).alias("_row")
    )
    return latest.select("location", "fetch_date", "_row.*").select(*DAILY_WEATHER_COLUMNS)


def deduplicated_weekly_risk(daily: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Weekly risk summary counted on one stored version per location and day.

    The version is the one current at the end of ``as_of`` (UTC), so a second
    load of the same days with an earlier ingestion time changes nothing.
    """
    day = to_date_value(as_of)
    start = window_start(day, "last_30_days")
    # Only days inside the window matter, so filter before picking versions.
    current = latest_daily_weather(
        daily.where(F.col("fetch_date") >= F.lit(start)), end_of_day_utc(day)
    )
    return weekly_risk_summary(current, day)


def _row_digest() -> list[Column]:
    """Two 64-bit hashes over all columns of a daily row, which only exact copies share.

    A hash passes over nulls, so each column also says whether it is null.
    """
    parts = [part for c in DAILY_WEATHER_COLUMNS for part in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(*parts).alias("_h1"), F.xxhash64(F.lit(1), *reversed(parts)).alias("_h2")]


def history_repeat_audit(daily: DataFrame) -> DataFrame:
    """How much the append-only history repeats days and holds exact copies.

    Exact copies are found by a 128-bit digest of the whole row, so a row crosses the
    network as its place and two numbers. Days and runs are counted from their own
    distinct pairs with the place, most of which each task already merges.
    """
    rows = daily.groupBy("location", *_row_digest()).agg(F.count(F.lit(1)).alias("_n"))
    days = daily.where(F.col("fetch_date").isNotNull()).select("location", "fetch_date").distinct()
    runs = daily.where(F.col("pipeline_run_id").isNotNull()).select("location", "pipeline_run_id").distinct()

    def counts(found: DataFrame, stored=0, day=0, run=0, copies=0) -> DataFrame:
        figures = {"stored": stored, "day": day, "run": run, "copies": copies}
        return found.select("location", *[F.lit(v).cast(T.LongType()).alias(k) for k, v in figures.items()])

    counted = (
        counts(rows, stored=F.col("_n"), copies=F.col("_n") - 1)
        .unionByName(counts(days, day=1))
        .unionByName(counts(runs, run=1))
    )
    per_location = counted.groupBy("location").agg(
        F.sum("stored").alias("stored_rows"),
        F.sum("day").alias("distinct_days"),
        F.sum("run").alias("runs"),
        F.sum("copies").alias("exact_repeat_rows"),
    )
    inflation = F.when(F.col("distinct_days") > 0, F.col("stored_rows") / F.col("distinct_days"))
    return per_location.withColumn("inflation", inflation)


def weather_date_gaps(daily: DataFrame) -> DataFrame:
    """Days missing from each location's history between its first and last day.

    The calendar per location is bounded by its date span; the anti join is
    keyed by (location, date), so no location is handled by a single task.
    """
    stored = (
        daily.where(F.col("location").isNotNull() & F.col("fetch_date").isNotNull())
        .select("location", "fetch_date")
        .distinct()
    )
    bounds = stored.groupBy("location").agg(
        F.min("fetch_date").alias("_first"), F.max("fetch_date").alias("_last")
    )
    calendar = bounds.select(
        "location", F.explode(F.sequence("_first", "_last")).alias("missing_date")
    )
    return calendar.join(
        stored.withColumnRenamed("fetch_date", "missing_date"),
        on=["location", "missing_date"],
        how="left_anti",
    )


def daily_risk_mix(daily: DataFrame) -> DataFrame:
    """Per day, locations by risk category on their current forecast, and the riskiest."""
    current = latest_daily_weather(daily)
    category = F.col("risk_category")
    riskiest_key = F.when(_risk().isNotNull(), F.struct((-_risk()).alias("r"), F.col("location").alias("l")))
    return current.groupBy("fetch_date").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("locations"),
        F.count_if(category == "HIGH").cast(T.LongType()).alias("high_locations"),
        F.count_if(category == "MEDIUM").cast(T.LongType()).alias("medium_locations"),
        F.count_if(category == "LOW").cast(T.LongType()).alias("low_locations"),
        F.count_if(_risk().isNull()).cast(T.LongType()).alias("unscored_locations"),
        F.avg(_risk()).alias("mean_risk"),
        F.min_by(F.col("location"), riskiest_key).alias("riskiest_location"),
    )


__all__ = [
    "approx_run_audit",
    "best_worst_days",
    "daily_risk_mix",
    "deduplicated_weekly_risk",
    "default_as_of",
    "heat_stress",
    "history_repeat_audit",
    "latest_daily_weather",
    "location_risk_ranking",
    "mean_risk_per_location",
    "risk_trend",
    "rows_per_location",
    "run_audit",
    "run_audit_rows",
    "scan_window",
    "weather_date_gaps",
    "weekly_risk_summary",
    "weekly_summary_rows",
    "window_start",
]



def forecast_skill(daily: DataFrame) -> DataFrame:
    """How far ahead the stored forecasts can be trusted, by lead time.

    Every run stores each day of its window, so a day is forecast by several
    runs before it is observed. The final stored version of a place-day (the
    current one) stands for what happened; each earlier version is a forecast
    made ``lead_days`` before that day (its day minus the UTC date it was
    loaded; a negative lead is a later revision of an observed day). Per lead
    time: the number of forecasts, the mean absolute error of
    the risk index and of the maximum temperature, and how often the risk
    category matched. Both sides are keyed by (location, fetch_date), so a busy
    place spreads over its days.
    """
    final = latest_daily_weather(daily).select(
        "location",
        "fetch_date",
        F.col("campaign_risk_index").alias("_risk_final"),
        F.col("max_temp_c").alias("_tmax_final"),
        F.col("risk_category").alias("_cat_final"),
        F.col("ingested_at").alias("_final_at"),
        F.col("pipeline_run_id").alias("_final_run"),
    )
    rows = daily.where(F.col("location").isNotNull() & F.col("fetch_date").isNotNull())
    # A hash table of the final versions, one per place-day, is far smaller than all versions sorted.
    pairs = rows.join(final.hint("shuffle_hash"), on=["location", "fetch_date"]).where(
        (F.col("ingested_at") != F.col("_final_at")) | (F.col("pipeline_run_id") != F.col("_final_run"))
    )
    lead = F.datediff(F.col("fetch_date"), utc_date(F.col("ingested_at")))
    both_scored = F.col("risk_category").isNotNull() & F.col("_cat_final").isNotNull()
    return (
        pairs.withColumn("lead_days", lead.cast(T.IntegerType()))
        .groupBy("lead_days")
        .agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("forecasts"),
            F.avg(F.abs(_risk() - F.col("_risk_final"))).alias("mean_abs_risk_error"),
            F.avg(F.abs(F.col("max_temp_c") - F.col("_tmax_final"))).alias("mean_abs_max_temp_error"),
            (
                F.count_if(both_scored & (F.col("risk_category") == F.col("_cat_final")))
                / F.nullif(F.count_if(both_scored), F.lit(0))
            ).alias("category_match_rate"),
        )
        .orderBy("lead_days")
    )
