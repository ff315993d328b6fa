-- Every stored version of a place's day, and when the next one replaced it.
WITH versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY location, fetch_date, ingested_at ORDER BY pipeline_run_id DESC,
                 country DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, avg_temp_c DESC NULLS LAST, max_temp_c DESC NULLS LAST, min_temp_c DESC NULLS LAST, temp_variance_c DESC NULLS LAST, precipitation_mm DESC NULLS LAST, precipitation_prob DESC NULLS LAST, windspeed_kmh DESC NULLS LAST, weathercode DESC NULLS LAST, campaign_risk_index DESC NULLS LAST, risk_category DESC NULLS LAST
    ) AS rn
    FROM daily_weather
    WHERE location IS NOT NULL AND fetch_date IS NOT NULL AND ingested_at IS NOT NULL
)
SELECT
    * EXCLUDE (rn),
    lead(ingested_at) OVER (PARTITION BY location, fetch_date ORDER BY ingested_at) AS valid_to
FROM versions
WHERE rn = 1
