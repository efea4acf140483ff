WITH periods AS (
    SELECT sku, valid_from, valid_to, sku_cost
    FROM cost_validity_intervals
    WHERE valid_from <= valid_to
), usual AS (
    SELECT sku, quantile_disc(sku_cost, 0.5) AS usual_cost
    FROM periods
    WHERE sku_cost > 0
    GROUP BY sku
)
SELECT p.*, usual_cost, coalesce(sum(l.quantity), 0) AS quantity,
       round(sum((sku_cost - usual_cost) * coalesce(l.quantity, 0)::DECIMAL(19, 3)), 2)
           AS misstated_cost
FROM periods p
LEFT JOIN usual USING (sku)
LEFT JOIN counted_lines l ON l.sku = p.sku AND order_day BETWEEN valid_from AND valid_to
WHERE sku_cost <= 0 OR sku_cost > 3 * usual_cost OR 3 * sku_cost < usual_cost
GROUP BY ALL
