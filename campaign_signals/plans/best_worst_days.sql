-- The three riskiest and three safest scored days per location over the last
-- 30 days; equal risks ordered by date, then run id.
WITH params AS (
    SELECT CAST(max(timezone('UTC', ingested_at)) AS DATE) AS as_of FROM daily_weather
),
rows_in AS (
    SELECT d.* FROM daily_weather d, params p
    WHERE d.fetch_date >= p.as_of - 30 AND d.campaign_risk_index IS NOT NULL
)
SELECT
    location,
    list(struct_pack(fetch_date := fetch_date, campaign_risk_index := campaign_risk_index, risk_category := risk_category)
         ORDER BY campaign_risk_index DESC, fetch_date, pipeline_run_id)[1:3] AS top_3_worst_days,
    list(struct_pack(fetch_date := fetch_date, campaign_risk_index := campaign_risk_index, risk_category := risk_category)
         ORDER BY campaign_risk_index ASC, fetch_date, pipeline_run_id)[1:3] AS top_3_best_days
FROM rows_in
GROUP BY location
ORDER BY location
