-- Coverage, size and null rates of the ten most recent load runs, expecting
-- five locations per run.
WITH agg AS (
    SELECT
        pipeline_run_id,
        min(ingested_at) AS first_ingest,
        count(DISTINCT location) AS loaded,
        count(*) AS total_rows,
        count(*) FILTER (WHERE campaign_risk_index IS NULL) AS risk_nulls,
        count(*) FILTER (WHERE precipitation_mm IS NULL) AS precip_nulls,
        min(fetch_date) AS earliest_fetch_date,
        max(fetch_date) AS latest_fetch_date
    FROM daily_weather
    GROUP BY pipeline_run_id
)
SELECT
    pipeline_run_id,
    CAST(timezone('UTC', first_ingest) AS DATE) AS run_date,
    CAST(loaded AS BIGINT) AS locations_loaded,
    CASE WHEN loaded < 5 THEN 'WARNING — only ' || CAST(loaded AS VARCHAR) || '/5 locations' ELSE 'OK' END AS location_coverage,
    CAST(total_rows AS BIGINT) AS total_rows,
    CAST((2 * risk_nulls * 1000 + total_rows) // (2 * total_rows) AS DOUBLE) / 10 AS risk_null_rate_pct,
    CAST((2 * precip_nulls * 1000 + total_rows) // (2 * total_rows) AS DOUBLE) / 10 AS precip_null_rate_pct,
    earliest_fetch_date,
    latest_fetch_date,
    CAST(datediff('day', earliest_fetch_date, latest_fetch_date) + 1 AS BIGINT) AS days_covered
FROM agg
ORDER BY run_date DESC, first_ingest DESC, pipeline_run_id
LIMIT 10
