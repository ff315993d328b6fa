-- Stored rows of the last 30 days and later, as of the latest load's UTC date.
WITH params AS (
    SELECT CAST(max(timezone('UTC', ingested_at)) AS DATE) AS as_of FROM daily_weather
)
SELECT d.* FROM daily_weather d, params p WHERE d.fetch_date >= p.as_of - 30
