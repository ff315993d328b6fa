-- Per client channel: runs tried and succeeded, attempts, failures, last
-- success and the number of its latest runs since its last successful run.
WITH starts AS (
    SELECT run_id, min(started_at) AS run_start FROM fetch_attempts GROUP BY run_id
),
per_run AS (
    SELECT
        a.client_id, a.channel, a.run_id, s.run_start,
        count(*) AS attempts,
        count(*) FILTER (WHERE a.status = 'failed') AS failed,
        bool_or(coalesce(a.status = 'success', false)) AS ok,
        max(a.finished_at) FILTER (WHERE a.status = 'success') AS ok_at
    FROM fetch_attempts a JOIN starts s USING (run_id)
    GROUP BY a.client_id, a.channel, a.run_id, s.run_start
),
last_ok AS (
    SELECT client_id, channel, max(run_start) FILTER (WHERE ok) AS last_ok_start FROM per_run GROUP BY ALL
)
SELECT
    p.client_id, p.channel,
    CAST(count(*) AS BIGINT) AS runs_attempted,
    CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS runs_succeeded,
    CAST(sum(attempts) AS BIGINT) AS attempts,
    CAST(sum(failed) AS BIGINT) AS failed_attempts,
    count(*) FILTER (WHERE ok) / count(*) AS success_rate,
    max(ok_at) AS last_success_at,
    CAST(count(*) FILTER (WHERE l.last_ok_start IS NULL OR p.run_start > l.last_ok_start) AS BIGINT) AS current_failure_streak
FROM per_run p JOIN last_ok l USING (client_id, channel)
GROUP BY p.client_id, p.channel
