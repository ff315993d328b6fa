WITH known AS (
    SELECT DISTINCT ON (result_id) *
    FROM campaign_results
    WHERE conversions IS NOT NULL
    ORDER BY result_id
),
weather AS (
    SELECT location, fetch_date, risk_category
    FROM daily_weather
    QUALIFY row_number() OVER (
        PARTITION BY location, fetch_date ORDER BY ingested_at DESC, pipeline_run_id DESC,
                 country DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, avg_temp_c DESC NULLS LAST, max_temp_c DESC NULLS LAST, min_temp_c DESC NULLS LAST, temp_variance_c DESC NULLS LAST, precipitation_mm DESC NULLS LAST, precipitation_prob DESC NULLS LAST, windspeed_kmh DESC NULLS LAST, weathercode DESC NULLS LAST, campaign_risk_index DESC NULLS LAST, risk_category DESC NULLS LAST
    ) = 1
),
scored AS (
    SELECT k.category, w.risk_category, k.spend::DECIMAL(28, 6) AS spend, k.conversions
    FROM known k
    LEFT JOIN weather w ON w.location = k.location AND w.fetch_date = k.day
),
totals AS (
    SELECT category, sum(spend)::DOUBLE / nullif(sum(conversions), 0)::DOUBLE AS usual
    FROM scored
    GROUP BY category
)
SELECT
    category,
    risk_category,
    count(*) AS results,
    sum(spend)::DOUBLE AS spend,
    sum(conversions)::BIGINT AS conversions,
    sum(spend)::DOUBLE / nullif(sum(conversions), 0)::DOUBLE AS cpa,
    sum(spend)::DOUBLE / nullif(sum(conversions), 0)::DOUBLE / nullif(any_value(usual), 0) - 1 AS cpa_vs_category
FROM scored
JOIN totals USING (category)
GROUP BY category, risk_category
