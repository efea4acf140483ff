WITH spell_days AS (
    SELECT sku, start_day, end_day, spell_days,
           unnest(generate_series(start_day - 28, end_day, INTERVAL 1 DAY))::DATE AS order_day
    FROM promo_spells
    WHERE start_day >= DATE '2021-11-29' AND end_day <= DATE '2022-05-01'
), measured AS (
    SELECT *,
           NOT EXISTS (SELECT 1 FROM promo_spells s
                       WHERE s.sku = d.sku AND d.order_day BETWEEN s.start_day AND s.end_day)
               AS plain,
           coalesce((SELECT sum(quantity) FROM counted_lines l
                     WHERE l.sku = d.sku AND l.order_day = d.order_day AND item_pack_sku IS NULL),
                    0) AS quantity
    FROM spell_days d
)
SELECT sku, start_day, end_day, spell_days,
       sum(quantity) FILTER (order_day >= start_day) AS promo_quantity,
       count(*) FILTER (plain)::INT AS baseline_days,
       sum(if(plain, quantity, 0)) AS baseline_quantity,
       CASE WHEN baseline_quantity > 0
            THEN (promo_quantity / spell_days) / (baseline_quantity / baseline_days) END AS uplift
FROM measured
GROUP BY sku, start_day, end_day, spell_days
