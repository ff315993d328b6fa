-- Per location: stored rows, distinct days and runs, exact copies and the
-- inflation of stored rows over distinct days.
WITH copies AS (
    SELECT *, count(*) AS c FROM daily_weather GROUP BY ALL
)
SELECT
    location,
    CAST(sum(c) AS BIGINT) AS stored_rows,
    CAST(count(DISTINCT fetch_date) AS BIGINT) AS distinct_days,
    CAST(count(DISTINCT pipeline_run_id) AS BIGINT) AS runs,
    CAST(sum(c) - count(*) AS BIGINT) AS exact_repeat_rows,
    CAST(sum(c) AS DOUBLE) / nullif(count(DISTINCT fetch_date), 0) AS inflation
FROM copies
GROUP BY location
