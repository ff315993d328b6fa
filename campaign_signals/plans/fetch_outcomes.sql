-- Per run: locations requested, fetched and failed, and whether all failed.
WITH p AS (
    SELECT DISTINCT ON (payload_id) * FROM weather_payloads
),
per_location AS (
    SELECT run_id, location, bool_or(coalesce(http_status = 200, false)) AS ok
    FROM p GROUP BY run_id, location
)
SELECT
    run_id,
    CAST(count(*) AS BIGINT) AS locations_requested,
    CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS locations_ok,
    CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS locations_failed,
    coalesce(list(location ORDER BY location) FILTER (WHERE NOT ok), CAST([] AS VARCHAR[])) AS failed_locations,
    count(*) FILTER (WHERE ok) = 0 AS all_failed
FROM per_location
GROUP BY run_id
