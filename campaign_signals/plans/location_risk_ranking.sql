-- Locations ranked by this week's exact mean risk (weeks start on Sunday),
-- as of the UTC date of the latest load.
WITH params AS (
    SELECT CAST(max(timezone('UTC', ingested_at)) AS DATE) AS as_of FROM daily_weather
),
rows_in AS (
    SELECT d.* FROM daily_weather d, params p
    WHERE d.fetch_date >= p.as_of - CAST(dayofweek(p.as_of) AS INTEGER)
),
agg AS (
    SELECT
        location,
        sum(CAST(round(campaign_risk_index * 1000000) AS HUGEINT)) AS risk_s,
        count(campaign_risk_index) AS risk_n,
        sum(CAST(round(avg_temp_c * 1000000) AS HUGEINT)) AS temp_s,
        count(avg_temp_c) AS temp_n,
        sum(CAST(round(precipitation_prob * 1000000) AS HUGEINT)) AS prob_s,
        count(precipitation_prob) AS prob_n,
        sum(CAST(round(windspeed_kmh * 1000000) AS HUGEINT)) AS wind_s,
        count(windspeed_kmh) AS wind_n,
        sum(CAST(round(precipitation_mm * 1000000) AS HUGEINT)) AS rain_s,
        count(precipitation_mm) AS rain_n,
        arg_max(risk_category, campaign_risk_index) FILTER (WHERE campaign_risk_index IS NOT NULL) AS dominant_risk_category
    FROM rows_in
    GROUP BY location
)
SELECT
    location,
    CAST(sign(risk_s) * ((2 * abs(risk_s) * 1000 + risk_n * 1000000) // (2 * nullif(risk_n, 0) * 1000000)) AS DOUBLE) / 1000 AS avg_risk_this_week,
    CAST(sign(temp_s) * ((2 * abs(temp_s) * 10 + temp_n * 1000000) // (2 * nullif(temp_n, 0) * 1000000)) AS DOUBLE) / 10 AS avg_temp_c,
    CAST(sign(prob_s) * ((2 * abs(prob_s) * 10 + prob_n * 1000000) // (2 * nullif(prob_n, 0) * 1000000)) AS DOUBLE) / 10 AS avg_rain_probability_pct,
    CASE WHEN rain_n > 0 THEN CAST(sign(rain_s) * ((2 * abs(rain_s) * 10 + 1000000) // 2000000) AS DOUBLE) / 10 END AS total_rainfall_mm,
    CAST(sign(wind_s) * ((2 * abs(wind_s) * 10 + wind_n * 1000000) // (2 * nullif(wind_n, 0) * 1000000)) AS DOUBLE) / 10 AS avg_windspeed_kmh,
    dominant_risk_category,
    CAST(rank() OVER (ORDER BY CAST(risk_s AS DOUBLE) / nullif(risk_n, 0) DESC NULLS LAST) AS BIGINT) AS risk_rank
FROM agg
ORDER BY risk_rank, location
