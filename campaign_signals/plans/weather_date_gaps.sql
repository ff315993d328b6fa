-- Days missing from each location's history between its first and last day.
WITH stored AS (
    SELECT DISTINCT location, fetch_date FROM daily_weather
    WHERE location IS NOT NULL AND fetch_date IS NOT NULL
),
bounds AS (
    SELECT location, min(fetch_date) AS first_day, max(fetch_date) AS last_day
    FROM stored GROUP BY location
),
calendar AS (
    SELECT location, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS missing_date
    FROM bounds
)
SELECT c.location, c.missing_date
FROM calendar c
ANTI JOIN stored s ON c.location = s.location AND c.missing_date = s.fetch_date
