-- Hot-day counts, their share and the campaign-mix signal per location over
-- the last 30 days.
WITH params AS (
    SELECT CAST(max(timezone('UTC', ingested_at)) AS DATE) AS as_of FROM daily_weather
),
rows_in AS (
    SELECT d.* FROM daily_weather d, params p WHERE d.fetch_date >= p.as_of - 30
),
agg AS (
    SELECT
        location,
        count(*) AS total_days,
        count(*) FILTER (WHERE max_temp_c >= 35) AS heat,
        count(*) FILTER (WHERE max_temp_c >= 40) AS extreme,
        max(CAST(round(max_temp_c * 1000000) AS HUGEINT)) AS peak_m,
        sum(CAST(round(max_temp_c * 1000000) AS HUGEINT)) AS t_s,
        count(max_temp_c) AS t_n
    FROM rows_in
    GROUP BY location
)
SELECT
    location,
    CAST(total_days AS BIGINT) AS total_days,
    CAST(heat AS BIGINT) AS heat_stress_days,
    CAST(extreme AS BIGINT) AS extreme_heat_days,
    CAST((2 * heat * 1000 + total_days) // (2 * total_days) AS DOUBLE) / 10 AS heat_stress_pct,
    CAST(sign(peak_m) * ((2 * abs(peak_m) * 10 + 1000000) // 2000000) AS DOUBLE) / 10 AS peak_temp_c,
    CAST(sign(t_s) * ((2 * abs(t_s) * 10 + t_n * 1000000) // (2 * nullif(t_n, 0) * 1000000)) AS DOUBLE) / 10 AS avg_max_temp_c,
    CASE
        WHEN heat * 2 >= total_days THEN 'HIGH — consider digital-first mix'
        WHEN heat * 4 >= total_days THEN 'MODERATE — monitor outdoor performance'
        ELSE 'LOW — outdoor conditions acceptable'
    END AS campaign_mix_signal
FROM agg
ORDER BY heat_stress_pct DESC, location
