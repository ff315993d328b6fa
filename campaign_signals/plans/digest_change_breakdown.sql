-- Each summed metric's change since the previous run, by days added, dropped and revised.
WITH r AS (
    SELECT DISTINCT ON (row_id) * FROM channel_rows
),
runs AS (
    SELECT run_id, min(fetched_at) AS started, CAST(min(timezone('UTC', fetched_at)) AS DATE) AS run_date
    FROM r GROUP BY run_id
),
pairs AS (
    SELECT
        run_id, client_id, channel, run_date,
        lag(run_id) OVER w AS previous_run_id, lag(run_date) OVER w AS previous_date
    FROM (SELECT DISTINCT run_id, client_id, channel FROM r) JOIN runs USING (run_id)
    WINDOW w AS (PARTITION BY client_id, channel ORDER BY started, run_id)
),
metrics(channel, metric, field, units) AS (
    VALUES ('google_ads', 'spend', 'cost_micros', 1000000), ('google_ads', 'conversions', 'conversions', 1),
           ('meta', 'spend', 'spend', 1), ('meta', 'conversions', 'purchases', 1),
           ('ga4', 'sessions', 'sessions', 1), ('ga4', 'goal_completions', 'goal_completions', 1),
           ('hubspot', 'leads', 'new_leads', 1)
),
days AS (
    SELECT run_id, client_id, channel, field, day, sum(CAST(value AS DECIMAL(30, 6))) AS amount
    FROM r GROUP BY ALL
),
wanted AS (
    SELECT pairs.*, metric, field, units, CAST(d.day AS DATE) AS day
    FROM pairs JOIN metrics USING (channel),
         LATERAL (SELECT unnest(generate_series(previous_date - 7, run_date - 1, INTERVAL 1 DAY)) AS day) d
    WHERE previous_run_id IS NOT NULL
),
amounts AS (
    SELECT
        w.*,
        w.day BETWEEN w.run_date - 7 AND w.run_date - 1 AS in_current,
        w.day BETWEEN w.previous_date - 7 AND w.previous_date - 1 AS in_previous,
        coalesce(c.amount, 0) AS now, coalesce(p.amount, 0) AS before
    FROM wanted w
    LEFT JOIN days c ON (c.run_id, c.client_id, c.channel, c.field, c.day) = (w.run_id, w.client_id, w.channel, w.field, w.day)
    LEFT JOIN days p ON (p.run_id, p.client_id, p.channel, p.field, p.day) = (w.previous_run_id, w.client_id, w.channel, w.field, w.day)
)
SELECT
    run_id, client_id, channel, metric, previous_run_id,
    CAST(coalesce(sum(now) FILTER (in_current), 0) AS DOUBLE) / any_value(units) AS value,
    CAST(coalesce(sum(before) FILTER (in_previous), 0) AS DOUBLE) / any_value(units) AS previous_value,
    CAST(coalesce(sum(now) FILTER (in_current AND NOT in_previous), 0) AS DOUBLE) / any_value(units) AS added,
    CAST(coalesce(sum(before) FILTER (in_previous AND NOT in_current), 0) AS DOUBLE) / any_value(units) AS dropped,
    CAST(coalesce(sum(now - before) FILTER (in_current AND in_previous), 0) AS DOUBLE) / any_value(units) AS revised
FROM amounts
GROUP BY run_id, client_id, channel, metric, previous_run_id
