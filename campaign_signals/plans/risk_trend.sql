-- Daily risk rows of the last 14 days with a three-row rolling mean and the
-- change from the previous stored row of the same location.
WITH params AS (
    SELECT CAST(max(timezone('UTC', ingested_at)) AS DATE) AS as_of FROM daily_weather
),
rows_in AS (
    SELECT d.* FROM daily_weather d, params p WHERE d.fetch_date >= p.as_of - 14
),
w AS (
    SELECT
        *,
        CAST(round(campaign_risk_index * 1000000) AS HUGEINT)
            - CAST(round(lag(campaign_risk_index) OVER o * 1000000) AS HUGEINT) AS d_micro,
        sum(CAST(round(campaign_risk_index * 1000000) AS HUGEINT)) OVER (o ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
        count(campaign_risk_index) OVER (o ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3
    FROM rows_in
    WINDOW o AS (PARTITION BY location ORDER BY fetch_date ASC NULLS FIRST, ingested_at ASC NULLS FIRST,
                 pipeline_run_id ASC NULLS FIRST, country ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, avg_temp_c ASC NULLS FIRST, max_temp_c ASC NULLS FIRST, min_temp_c ASC NULLS FIRST, temp_variance_c ASC NULLS FIRST, precipitation_mm ASC NULLS FIRST, precipitation_prob ASC NULLS FIRST, windspeed_kmh ASC NULLS FIRST, weathercode ASC NULLS FIRST, campaign_risk_index ASC NULLS FIRST, risk_category ASC NULLS FIRST)
)
SELECT
    location,
    fetch_date,
    campaign_risk_index,
    risk_category,
    avg_temp_c,
    precipitation_prob,
    precipitation_mm,
    windspeed_kmh,
    CAST(sign(s3) * ((2 * abs(s3) * 1000 + n3 * 1000000) // (2 * nullif(n3, 0) * 1000000)) AS DOUBLE) / 1000 AS risk_3day_rolling_avg,
    CAST(sign(d_micro) * ((2 * abs(d_micro) * 1000 + 1000000) // 2000000) AS DOUBLE) / 1000 AS risk_delta_vs_yesterday
FROM w
ORDER BY location, fetch_date DESC
