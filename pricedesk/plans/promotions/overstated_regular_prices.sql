WITH promoted AS (
    SELECT * FROM effective_promotions WHERE state_code = 'LIMA' AND campaign IS NOT NULL
)
SELECT s.sku, start_day, end_day, p.campaign, p.regular_price AS declared_price,
       round(max(gross_value / quantity)::DECIMAL(38, 10), 2) AS highest_charged,
       count(DISTINCT order_day) AS selling_days,
       (declared_price - highest_charged) / nullif(highest_charged, 0) AS overstatement,
       start_day - 28 >= DATE '2021-11-01' AS full_baseline
FROM promo_spells s
JOIN promoted p ON p.sku = s.sku AND p.promo_day = start_day
JOIN shelf_lines l ON l.sku = s.sku AND start_day - order_day BETWEEN 1 AND 28
ANTI JOIN promoted q ON q.sku = l.sku AND q.promo_day = order_day
GROUP BY s.sku, start_day, end_day, p.campaign, p.regular_price
HAVING 100 * declared_price > 105 * highest_charged
