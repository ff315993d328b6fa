-- Mean risk per run and location with a three-decimal label, or N/A.
SELECT
    pipeline_run_id,
    location,
    avg(campaign_risk_index) AS mean_risk,
    coalesce(printf('%.3f', avg(campaign_risk_index)), 'N/A') AS risk_label
FROM daily_weather
GROUP BY pipeline_run_id, location
