WITH current_rows AS (
    SELECT *
    FROM metric_snapshots
    WHERE metric IN ('cpa', 'bounce_rate', 'mql_rate')
    QUALIFY row_number() OVER (
        PARTITION BY client_id, channel, metric, period_start
        ORDER BY fetched_at DESC, is_stale, run_id DESC
    ) = 1
),
compared AS (
    SELECT c.*, CASE WHEN metric = 'cpa' THEN w.currency END AS currency
    FROM current_rows c
    JOIN workspaces w USING (client_id)
    WHERE value IS NOT NULL
)
SELECT
    a.client_id,
    a.channel,
    a.metric,
    a.period_start,
    a.value,
    count(*) AS clients,
    median(b.value) AS median_value,
    count(*) FILTER (WHERE b.value < a.value) / count(*) AS lower_share
FROM compared a
JOIN compared b
    ON a.channel = b.channel
    AND a.metric = b.metric
    AND a.period_start = b.period_start
    AND a.currency IS NOT DISTINCT FROM b.currency
GROUP BY ALL
