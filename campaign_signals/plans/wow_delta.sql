-- Change of each current metric against the current row exactly seven days
-- earlier for the same client, channel and metric.
WITH cur AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY client_id, channel, metric, period_start
            ORDER BY fetched_at DESC, is_stale ASC, run_id DESC
        ) AS rn
        FROM metric_snapshots
    )
    WHERE rn = 1
)
SELECT
    c.run_id, c.client_id, c.channel, c.metric, c.period_start, c.period_end, c.value,
    p.value AS prior_value,
    c.value - p.value AS delta_abs,
    CASE WHEN p.value <> 0 THEN (c.value - p.value) / abs(p.value) END AS delta_pct,
    c.is_stale
FROM cur c
LEFT JOIN cur p
    ON p.client_id = c.client_id AND p.channel = c.channel AND p.metric = c.metric
   AND p.period_start = c.period_start - 7
