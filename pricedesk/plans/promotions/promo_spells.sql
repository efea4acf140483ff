WITH promoted AS (
    SELECT sku, promo_day, campaign,
           promo_day - lag(promo_day) OVER (PARTITION BY sku ORDER BY promo_day) - 1 AS rest
    FROM effective_promotions
    WHERE state_code = 'LIMA' AND campaign IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (rest > 0) OVER (PARTITION BY sku ORDER BY promo_day) AS spell
    FROM promoted
)
SELECT sku, min(promo_day) AS start_day, max(promo_day) AS end_day, count(*)::INT AS spell_days,
       arg_min(campaign, promo_day) AS first_campaign, count(DISTINCT campaign) AS campaign_count,
       nullif(max(rest), 0)::INT AS rest_days
FROM numbered
GROUP BY sku, spell
