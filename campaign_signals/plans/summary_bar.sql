-- Total spend, total conversions and blended CPA per client and week over the
-- current paid-channel rows, each with its change against seven days earlier.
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
wk AS (
    SELECT
        client_id, period_start, max(period_end) AS period_end,
        CAST(sum(CASE WHEN metric = 'spend' THEN CAST(value AS DECIMAL(30, 6)) END) AS DOUBLE) AS total_spend,
        CAST(sum(CASE WHEN metric = 'conversions' THEN CAST(value AS DECIMAL(30, 6)) END) AS DOUBLE) AS total_conversions,
        bool_or(is_stale) AS is_stale
    FROM cur
    WHERE channel IN ('google_ads', 'meta') AND metric IN ('spend', 'conversions')
    GROUP BY client_id, period_start
),
wk2 AS (
    SELECT *, CASE WHEN total_conversions <> 0 THEN total_spend / total_conversions END AS blended_cpa FROM wk
)
SELECT
    w.client_id, w.period_start, w.period_end, w.total_spend, w.total_conversions, w.blended_cpa,
    CASE WHEN p.total_spend <> 0 THEN (w.total_spend - p.total_spend) / abs(p.total_spend) END AS spend_delta_pct,
    CASE WHEN p.total_conversions <> 0 THEN (w.total_conversions - p.total_conversions) / abs(p.total_conversions) END AS conversions_delta_pct,
    CASE WHEN p.blended_cpa <> 0 THEN (w.blended_cpa - p.blended_cpa) / abs(p.blended_cpa) END AS cpa_delta_pct,
    w.is_stale
FROM wk2 w
LEFT JOIN wk2 p ON p.client_id = w.client_id AND p.period_start = w.period_start - 7
