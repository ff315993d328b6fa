-- Per located place, the dates of the fetch window (as of the latest load's
-- UTC date, 7 days back and 7 ahead) that daily_weather does not hold.
WITH params AS (
    SELECT CAST(max(timezone('UTC', ingested_at)) AS DATE) AS as_of FROM daily_weather
),
places AS (
    SELECT l.location_id, l.name AS location, l.lat AS latitude, l.lon AS longitude,
           CAST(unnest(generate_series(p.as_of - 7, p.as_of + 6, INTERVAL 1 DAY)) AS DATE) AS fetch_date
    FROM locations l, params p
    WHERE l.lat IS NOT NULL AND l.lon IS NOT NULL
),
held AS (
    SELECT DISTINCT location, fetch_date FROM daily_weather
)
SELECT location, latitude, longitude, min(fetch_date) AS start_date, max(fetch_date) AS end_date,
       CAST(count(*) AS BIGINT) AS missing_days
FROM places
ANTI JOIN held USING (location, fetch_date)
GROUP BY location_id, location, latitude, longitude
