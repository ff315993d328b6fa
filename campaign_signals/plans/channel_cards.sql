-- Headline metrics per channel card (position 1 to 3) with their weekly
-- change, staleness and whether the change was flagged as an anomaly.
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
        c.run_id, c.client_id, c.channel, c.metric, c.period_start, c.value, c.is_stale,
        p.value AS prior_value,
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
flagged AS (
    SELECT d.*,
        d.delta_pct IS NOT NULL
        AND abs(CAST(d.value AS DECIMAL(30, 6)) - CAST(d.prior_value AS DECIMAL(30, 6)))
            >= CAST(coalesce(o.threshold, f.threshold, 0.30) AS DECIMAL(30, 6)) * abs(CAST(d.prior_value AS DECIMAL(30, 6)))
        AS is_anomaly
    FROM deltas d
    LEFT JOIN th o ON o.client_id = d.client_id AND o.metric = d.metric
    LEFT JOIN th f ON f.client_id IS NULL AND f.metric = d.metric
),
cards(channel, metric, card_position) AS (
    VALUES
        ('google_ads', 'spend', 1), ('google_ads', 'cpa', 2), ('google_ads', 'conversions', 3),
        ('meta', 'spend', 1), ('meta', 'cpa', 2), ('meta', 'conversions', 3),
        ('ga4', 'sessions', 1), ('ga4', 'bounce_rate', 2), ('ga4', 'goal_completions', 3),
        ('hubspot', 'leads', 1), ('hubspot', 'mql_rate', 2), ('hubspot', 'pipeline_value', 3)
)
SELECT
    f.client_id, f.channel, f.period_start, CAST(k.card_position AS INTEGER) AS card_position, f.metric,
    f.value, f.delta_pct, f.is_stale, coalesce(f.is_anomaly, false) AS is_anomaly
FROM flagged f
JOIN cards k ON k.channel = f.channel AND k.metric = f.metric
