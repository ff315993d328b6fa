-- Canonical metric rows per run, client and channel over the seven days
-- before each run's date (the UTC date of its earliest fetch).
WITH r AS (
    SELECT DISTINCT ON (row_id) * FROM channel_rows
),
runs AS (
    SELECT run_id, CAST(min(timezone('UTC', fetched_at)) AS DATE) AS run_date FROM r GROUP BY run_id
),
d AS (
    SELECT r.*, runs.run_date FROM r JOIN runs USING (run_id)
    WHERE r.day BETWEEN runs.run_date - 7 AND runs.run_date - 1
),
g AS (
    SELECT
        run_id, client_id, channel,
        min(run_date) AS run_date,
        max(fetched_at) AS fetched_at,
        sum(CASE WHEN field = 'cost_micros' THEN CAST(value AS DECIMAL(30, 6)) END) AS cost_micros,
        sum(CASE WHEN field = 'conversions' THEN CAST(value AS DECIMAL(30, 6)) END) AS conversions,
        sum(CASE WHEN field = 'spend' THEN CAST(value AS DECIMAL(30, 6)) END) AS spend,
        sum(CASE WHEN field = 'purchases' THEN CAST(value AS DECIMAL(30, 6)) END) AS purchases,
        sum(CASE WHEN field = 'sessions' THEN CAST(value AS DECIMAL(30, 6)) END) AS sessions,
        sum(CASE WHEN field = 'bounced_sessions' THEN CAST(value AS DECIMAL(30, 6)) END) AS bounced_sessions,
        sum(CASE WHEN field = 'goal_completions' THEN CAST(value AS DECIMAL(30, 6)) END) AS goal_completions,
        sum(CASE WHEN field = 'new_leads' THEN CAST(value AS DECIMAL(30, 6)) END) AS new_leads,
        sum(CASE WHEN field = 'new_mqls' THEN CAST(value AS DECIMAL(30, 6)) END) AS new_mqls,
        arg_max(value, day) FILTER (WHERE field = 'open_deal_amount' AND value IS NOT NULL) AS deal_amount
    FROM d
    GROUP BY run_id, client_id, channel
),
v AS (
    SELECT
        *,
        CASE WHEN channel = 'google_ads' THEN CAST(cost_micros AS DOUBLE) / 1000000 ELSE CAST(spend AS DOUBLE) END AS ads_spend,
        CAST(CASE WHEN channel = 'google_ads' THEN conversions ELSE purchases END AS DOUBLE) AS ads_conv
    FROM g
),
m AS (
    SELECT
        run_id, client_id, channel, run_date, fetched_at,
        unnest(CASE
            WHEN channel IN ('google_ads', 'meta') THEN [
                {'metric': 'spend', 'value': ads_spend},
                {'metric': 'conversions', 'value': ads_conv},
                {'metric': 'cpa', 'value': CASE WHEN ads_conv <> 0 THEN ads_spend / ads_conv END}]
            WHEN channel = 'ga4' THEN [
                {'metric': 'sessions', 'value': CAST(sessions AS DOUBLE)},
                {'metric': 'bounce_rate', 'value': CASE WHEN sessions <> 0 THEN CAST(bounced_sessions AS DOUBLE) / CAST(sessions AS DOUBLE) END},
                {'metric': 'goal_completions', 'value': CAST(goal_completions AS DOUBLE)}]
            WHEN channel = 'hubspot' THEN [
                {'metric': 'leads', 'value': CAST(new_leads AS DOUBLE)},
                {'metric': 'mql_rate', 'value': CASE WHEN new_leads <> 0 THEN CAST(new_mqls AS DOUBLE) / CAST(new_leads AS DOUBLE) END},
                {'metric': 'pipeline_value', 'value': deal_amount}]
        END) AS mv
    FROM v
)
SELECT
    run_id, client_id, channel, mv.metric AS metric, mv.value AS value,
    run_date - 7 AS period_start, run_date - 1 AS period_end, fetched_at, false AS is_stale
FROM m
