-- Fresh, non-null metric values whose number for the same period changed
-- between fetches.
SELECT
    client_id, channel, metric, period_start,
    CAST(count(DISTINCT value) AS BIGINT) AS versions,
    min(value) AS min_value,
    max(value) AS max_value,
    min(fetched_at) AS first_fetched_at,
    max(fetched_at) AS last_fetched_at,
    CAST(count(DISTINCT run_id) AS BIGINT) AS runs
FROM metric_snapshots
WHERE NOT is_stale AND value IS NOT NULL
GROUP BY client_id, channel, metric, period_start
HAVING count(DISTINCT value) >= 2
