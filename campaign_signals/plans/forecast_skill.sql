-- Forecast errors by lead time: every stored version of a place-day other
-- than its final (current) one, against that final version.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY location, fetch_date
        ORDER BY ingested_at DESC, pipeline_run_id DESC,
                 country DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, avg_temp_c DESC NULLS LAST, max_temp_c DESC NULLS LAST, min_temp_c DESC NULLS LAST, temp_variance_c DESC NULLS LAST, precipitation_mm DESC NULLS LAST, precipitation_prob DESC NULLS LAST, windspeed_kmh DESC NULLS LAST, weathercode DESC NULLS LAST, campaign_risk_index DESC NULLS LAST, risk_category DESC NULLS LAST
    ) AS rn
    FROM daily_weather
    WHERE location IS NOT NULL AND fetch_date IS NOT NULL
),
final AS (
    SELECT location, fetch_date, campaign_risk_index AS risk_final, max_temp_c AS tmax_final,
           risk_category AS cat_final, ingested_at AS final_at, pipeline_run_id AS final_run
    FROM ranked WHERE rn = 1
),
pairs AS (
    SELECT d.*, f.risk_final, f.tmax_final, f.cat_final,
           CAST(datediff('day', CAST(timezone('UTC', d.ingested_at) AS DATE), d.fetch_date) AS INTEGER) AS lead_days
    FROM daily_weather d JOIN final f USING (location, fetch_date)
    WHERE d.ingested_at <> f.final_at OR d.pipeline_run_id <> f.final_run
)
SELECT
    lead_days,
    CAST(count(*) AS BIGINT) AS forecasts,
    avg(abs(campaign_risk_index - risk_final)) AS mean_abs_risk_error,
    avg(abs(max_temp_c - tmax_final)) AS mean_abs_max_temp_error,
    count(*) FILTER (WHERE risk_category IS NOT NULL AND cat_final IS NOT NULL AND risk_category = cat_final)
        / nullif(count(*) FILTER (WHERE risk_category IS NOT NULL AND cat_final IS NOT NULL), 0) AS category_match_rate
FROM pairs
GROUP BY lead_days
ORDER BY lead_days
