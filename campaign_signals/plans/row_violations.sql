-- Row-rule violations of stored daily rows per run and location: nulls in
-- required columns, risk outside [0, 1], and surplus repeated (date, location).
WITH per_key AS (
    SELECT
        pipeline_run_id, location, fetch_date,
        count(*) AS n,
        count(*) FILTER (WHERE campaign_risk_index < 0 OR campaign_risk_index > 1) AS out_of_bounds,
        count(*) FILTER (WHERE fetch_date IS NULL) AS null_fetch_date,
        count(*) FILTER (WHERE location IS NULL) AS null_location,
        count(*) FILTER (WHERE country IS NULL) AS null_country,
        count(*) FILTER (WHERE pipeline_run_id IS NULL) AS null_pipeline_run_id,
        count(*) FILTER (WHERE ingested_at IS NULL) AS null_ingested_at
    FROM daily_weather
    GROUP BY ALL
),
per_group AS (
    SELECT
        pipeline_run_id, location,
        sum(n - 1) AS surplus,
        sum(out_of_bounds) AS out_of_bounds,
        sum(null_fetch_date) AS null_fetch_date,
        sum(null_location) AS null_location,
        sum(null_country) AS null_country,
        sum(null_pipeline_run_id) AS null_pipeline_run_id,
        sum(null_ingested_at) AS null_ingested_at
    FROM per_key
    GROUP BY ALL
),
all_rules AS (
    SELECT pipeline_run_id, location, 'check_not_null' AS rule, 'fetch_date' AS field, null_fetch_date AS violations FROM per_group
    UNION ALL SELECT pipeline_run_id, location, 'check_not_null', 'location', null_location FROM per_group
    UNION ALL SELECT pipeline_run_id, location, 'check_not_null', 'country', null_country FROM per_group
    UNION ALL SELECT pipeline_run_id, location, 'check_not_null', 'pipeline_run_id', null_pipeline_run_id FROM per_group
    UNION ALL SELECT pipeline_run_id, location, 'check_not_null', 'ingested_at', null_ingested_at FROM per_group
    UNION ALL SELECT pipeline_run_id, location, 'check_risk_bounds', NULL, out_of_bounds FROM per_group
    UNION ALL SELECT pipeline_run_id, location, 'check_unique_key', NULL, surplus FROM per_group
)
SELECT pipeline_run_id, location, rule, field, CAST(violations AS BIGINT) AS violations
FROM all_rules
WHERE violations > 0
