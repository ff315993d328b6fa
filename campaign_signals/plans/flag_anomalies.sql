-- Weekly changes that reach their threshold (client override, else the
-- metric's default, else 0.30), compared on exact decimals.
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
),
deltas AS (
    SELECT
        c.run_id, c.client_id, c.channel, c.metric, c.period_start, c.value,
        p.value AS prior_value,
        c.value - p.value AS delta_abs,
        CASE WHEN p.value <> 0 THEN (c.value - p.value) / abs(p.value) END AS delta_pct
    FROM cur c
    LEFT JOIN cur p
        ON p.client_id = c.client_id AND p.channel = c.channel AND p.metric = c.metric
       AND p.period_start = c.period_start - 7
),
th AS (
    SELECT client_id, metric, arg_max(threshold, (updated_at, threshold_id)) AS threshold
    FROM anomaly_thresholds GROUP BY client_id, metric
),
resolved AS (
    SELECT d.*, coalesce(o.threshold, f.threshold, 0.30) AS threshold
    FROM deltas d
    LEFT JOIN th o ON o.client_id = d.client_id AND o.metric = d.metric
    LEFT JOIN th f ON f.client_id IS NULL AND f.metric = d.metric
)
SELECT
    run_id, client_id, channel, metric, period_start, value, prior_value, delta_pct, threshold,
    CASE WHEN delta_abs > 0 THEN 'up' ELSE 'down' END AS direction
FROM resolved
WHERE delta_pct IS NOT NULL
  AND abs(CAST(value AS DECIMAL(30, 6)) - CAST(prior_value AS DECIMAL(30, 6)))
      >= CAST(threshold AS DECIMAL(30, 6)) * abs(CAST(prior_value AS DECIMAL(30, 6)))
