-- The current version of each client channel metric and period: latest
-- fetch, then a fresh row over a stale one, then the greatest run id.
SELECT * EXCLUDE (rn)
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY client_id, channel, metric, period_start
        ORDER BY fetched_at DESC, is_stale ASC, run_id DESC
    ) AS rn
    FROM metric_snapshots
)
WHERE rn = 1
