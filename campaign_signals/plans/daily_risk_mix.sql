-- Per day, current-forecast locations by risk category, their mean risk and
-- the riskiest location (ties to the smallest name).
WITH current_rows AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY location, fetch_date ORDER BY ingested_at DESC, pipeline_run_id DESC,
                 country DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, avg_temp_c DESC NULLS LAST, max_temp_c DESC NULLS LAST, min_temp_c DESC NULLS LAST, temp_variance_c DESC NULLS LAST, precipitation_mm DESC NULLS LAST, precipitation_prob DESC NULLS LAST, windspeed_kmh DESC NULLS LAST, weathercode DESC NULLS LAST, campaign_risk_index DESC NULLS LAST, risk_category DESC NULLS LAST
        ) AS rn
        FROM daily_weather
        WHERE location IS NOT NULL AND fetch_date IS NOT NULL
    )
    WHERE rn = 1
)
SELECT
    fetch_date,
    CAST(count(*) AS BIGINT) AS locations,
    CAST(count(*) FILTER (WHERE risk_category = 'HIGH') AS BIGINT) AS high_locations,
    CAST(count(*) FILTER (WHERE risk_category = 'MEDIUM') AS BIGINT) AS medium_locations,
    CAST(count(*) FILTER (WHERE risk_category = 'LOW') AS BIGINT) AS low_locations,
    CAST(count(*) FILTER (WHERE campaign_risk_index IS NULL) AS BIGINT) AS unscored_locations,
    avg(campaign_risk_index) AS mean_risk,
    first(location ORDER BY campaign_risk_index DESC, location) FILTER (WHERE campaign_risk_index IS NOT NULL) AS riskiest_location
FROM current_rows
GROUP BY fetch_date
