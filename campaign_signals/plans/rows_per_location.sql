-- Stored rows per run and location, plus one total row per run.
SELECT pipeline_run_id, location, false AS is_total, CAST(count(*) AS BIGINT) AS rows
FROM daily_weather
GROUP BY pipeline_run_id, location
UNION ALL
SELECT pipeline_run_id, NULL AS location, true AS is_total, CAST(count(*) AS BIGINT) AS rows
FROM daily_weather
GROUP BY pipeline_run_id
