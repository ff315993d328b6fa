-- Per location: fetch successes, failures by kind and retries behind successes.
WITH p AS (
    SELECT DISTINCT ON (payload_id) * FROM weather_payloads
)
SELECT
    location,
    CAST(count(*) AS BIGINT) AS payloads,
    CAST(count(*) FILTER (WHERE http_status = 200) AS BIGINT) AS ok_payloads,
    CAST(count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS BIGINT) AS failed_payloads,
    CAST(count(*) FILTER (WHERE http_status IS NULL) AS BIGINT) AS timeouts,
    CAST(count(*) FILTER (WHERE http_status IN (400, 401, 403, 404, 422)) AS BIGINT) AS non_retryable,
    CAST(count(*) FILTER (WHERE http_status = 200 AND attempts > 1) AS BIGINT) AS retried_ok,
    CAST(max(attempts) AS INTEGER) AS max_attempts,
    avg(attempts) AS mean_attempts
FROM p
GROUP BY location
