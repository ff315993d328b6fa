-- One forecast request per located place: coordinates, the six daily
-- variables, Asia/Kolkata time and seven days of look-back.
SELECT
    name AS location,
    lat AS latitude,
    lon AS longitude,
    ['temperature_2m_max', 'temperature_2m_min', 'precipitation_sum',
     'precipitation_probability_max', 'windspeed_10m_max', 'weathercode'] AS daily,
    'Asia/Kolkata' AS timezone,
    CAST(7 AS INTEGER) AS past_days
FROM locations
WHERE lat IS NOT NULL AND lon IS NOT NULL
