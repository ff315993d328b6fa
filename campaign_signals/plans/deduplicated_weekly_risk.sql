-- Weekly risk counted on the version of each location-day current at the end
-- of the as-of date (the UTC date of the latest load).
WITH params AS (
    SELECT CAST(max(timezone('UTC', ingested_at)) AS DATE) AS as_of FROM daily_weather
),
current_rows AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT d.*, row_number() OVER (
            PARTITION BY location, fetch_date ORDER BY ingested_at DESC, pipeline_run_id DESC,
                 country DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, avg_temp_c DESC NULLS LAST, max_temp_c DESC NULLS LAST, min_temp_c DESC NULLS LAST, temp_variance_c DESC NULLS LAST, precipitation_mm DESC NULLS LAST, precipitation_prob DESC NULLS LAST, windspeed_kmh DESC NULLS LAST, weathercode DESC NULLS LAST, campaign_risk_index DESC NULLS LAST, risk_category DESC NULLS LAST
        ) AS rn
        FROM daily_weather d, params p
        WHERE location IS NOT NULL AND fetch_date IS NOT NULL
          AND timezone('UTC', ingested_at) < CAST(p.as_of + 1 AS TIMESTAMP)
    )
    WHERE rn = 1
),
rows_in AS (
    SELECT c.* FROM current_rows c, params p WHERE c.fetch_date >= p.as_of - 30
),
agg AS (
    SELECT
        location,
        CAST(fetch_date - CAST(dayofweek(fetch_date) AS INTEGER) AS DATE) AS week_start,
        sum(CAST(round(campaign_risk_index * 1000000) AS HUGEINT)) AS risk_s,
        count(campaign_risk_index) AS risk_n,
        sum(CAST(round(avg_temp_c * 1000000) AS HUGEINT)) AS temp_s,
        count(avg_temp_c) AS temp_n,
        sum(CAST(round(precipitation_prob * 1000000) AS HUGEINT)) AS prob_s,
        count(precipitation_prob) AS prob_n,
        sum(CAST(round(precipitation_mm * 1000000) AS HUGEINT)) AS rain_s,
        count(precipitation_mm) AS rain_n,
        count(*) FILTER (WHERE campaign_risk_index >= 0.70) AS high_risk_days,
        count(*) FILTER (WHERE campaign_risk_index BETWEEN 0.40 AND 0.69) AS medium_risk_days,
        count(*) FILTER (WHERE campaign_risk_index < 0.30) AS low_risk_days
    FROM rows_in
    GROUP BY 1, 2
)
SELECT
    location,
    week_start,
    CAST(sign(risk_s) * ((2 * abs(risk_s) * 1000 + risk_n * 1000000) // (2 * nullif(risk_n, 0) * 1000000)) AS DOUBLE) / 1000 AS avg_risk_score,
    CAST(sign(temp_s) * ((2 * abs(temp_s) * 10 + temp_n * 1000000) // (2 * nullif(temp_n, 0) * 1000000)) AS DOUBLE) / 10 AS avg_temp_c,
    CAST(sign(prob_s) * ((2 * abs(prob_s) * 10 + prob_n * 1000000) // (2 * nullif(prob_n, 0) * 1000000)) AS DOUBLE) / 10 AS avg_precip_prob_pct,
    CASE WHEN rain_n > 0 THEN CAST(sign(rain_s) * ((2 * abs(rain_s) * 10 + 1000000) // 2000000) AS DOUBLE) / 10 END AS total_rainfall_mm,
    CAST(high_risk_days AS BIGINT) AS high_risk_days,
    CAST(medium_risk_days AS BIGINT) AS medium_risk_days,
    CAST(low_risk_days AS BIGINT) AS low_risk_days
FROM agg
ORDER BY week_start DESC, avg_risk_score DESC NULLS LAST, location
