-- One log row per fetch run: timing, channels that fully succeeded or not,
-- snapshot rows written, anomalies flagged, status and distinct errors.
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
    SELECT c.run_id, c.client_id, c.metric, c.value, p.value AS prior_value
    FROM cur c
    JOIN cur p
        ON p.client_id = c.client_id AND p.channel = c.channel AND p.metric = c.metric
       AND p.period_start = c.period_start - 7
    WHERE p.value <> 0 AND c.value IS NOT NULL
),
th AS (
    SELECT client_id, metric, arg_max(threshold, (updated_at, threshold_id)) AS threshold
    FROM anomaly_thresholds GROUP BY client_id, metric
),
flags AS (
    SELECT d.run_id, count(*) AS n
    FROM deltas d
    LEFT JOIN th o ON o.client_id = d.client_id AND o.metric = d.metric
    LEFT JOIN th f ON f.client_id IS NULL AND f.metric = d.metric
    WHERE abs(CAST(d.value AS DECIMAL(30, 6)) - CAST(d.prior_value AS DECIMAL(30, 6)))
          >= CAST(coalesce(o.threshold, f.threshold, 0.30) AS DECIMAL(30, 6)) * abs(CAST(d.prior_value AS DECIMAL(30, 6)))
    GROUP BY d.run_id
),
pairs AS (
    SELECT run_id, client_id, channel, bool_or(coalesce(status = 'success', false)) AS ok
    FROM fetch_attempts GROUP BY run_id, client_id, channel
),
channels AS (
    SELECT run_id, channel, bool_and(ok) AS all_ok FROM pairs GROUP BY run_id, channel
),
per_run AS (
    SELECT
        run_id,
        coalesce(list(channel ORDER BY channel) FILTER (WHERE all_ok), CAST([] AS VARCHAR[])) AS channels_ok,
        coalesce(list(channel ORDER BY channel) FILTER (WHERE NOT all_ok), CAST([] AS VARCHAR[])) AS channels_failed
    FROM channels GROUP BY run_id
),
pair_counts AS (
    SELECT run_id, count(*) FILTER (WHERE ok) AS pairs_ok, count(*) FILTER (WHERE NOT ok) AS pairs_failed
    FROM pairs GROUP BY run_id
),
timing AS (
    SELECT
        run_id,
        min(started_at) AS started_at,
        CASE WHEN count(finished_at) = count(*) THEN max(finished_at) END AS completed_at,
        coalesce(list(DISTINCT error ORDER BY error) FILTER (WHERE error IS NOT NULL), CAST([] AS VARCHAR[])) AS errors
    FROM fetch_attempts GROUP BY run_id
),
written AS (
    SELECT run_id, count(*) AS n FROM metric_snapshots GROUP BY run_id
)
SELECT
    t.run_id, t.started_at, t.completed_at, r.channels_ok, r.channels_failed,
    CAST(coalesce(w.n, 0) AS BIGINT) AS rows_written,
    CAST(coalesce(fl.n, 0) AS BIGINT) AS anomalies_flagged,
    CASE
        WHEN t.completed_at IS NULL THEN 'incomplete'
        WHEN c.pairs_ok = 0 THEN 'failed'
        WHEN c.pairs_failed > 0 THEN 'partial'
        ELSE 'success'
    END AS status,
    t.errors
FROM timing t
JOIN per_run r USING (run_id)
JOIN pair_counts c USING (run_id)
LEFT JOIN written w USING (run_id)
LEFT JOIN flags fl USING (run_id)
