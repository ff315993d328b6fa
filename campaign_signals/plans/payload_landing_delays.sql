-- Per run: payloads (once per id), those landed more than 60 minutes after
-- their request, the longest delay in minutes and the first request time.
WITH p AS (
    SELECT DISTINCT ON (payload_id) * FROM weather_payloads
)
SELECT
    run_id,
    CAST(count(*) AS BIGINT) AS payloads,
    CAST(count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(requested_at)) / 60000000.0 > 60) AS BIGINT) AS landed_late,
    max((epoch_us(landed_at) - epoch_us(requested_at)) / 60000000.0) AS max_delay_minutes,
    min(requested_at) AS first_requested_at
FROM p
GROUP BY run_id
