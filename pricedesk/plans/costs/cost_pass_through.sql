WITH changes AS (
    SELECT sku, valid_from AS change_day,
           lag(sku_cost) OVER (PARTITION BY sku ORDER BY valid_from) AS old_cost,
           sku_cost AS new_cost
    FROM cost_validity_intervals
    WHERE valid_from <= valid_to
    QUALIFY old_cost > 0 AND new_cost > 0 AND old_cost <> new_cost
), prices AS (
    SELECT sku, change_day, order_day >= change_day AS afterwards,
           round((sum(gross_value) / sum(quantity))::DECIMAL(38, 10), 2) AS price
    FROM changes
    JOIN shelf_lines USING (sku)
    WHERE order_day - change_day BETWEEN -14 AND 13
    GROUP BY ALL
)
SELECT c.*, b.price AS price_before, a.price AS price_after,
       ((a.price - b.price) / b.price) / ((new_cost - old_cost) / old_cost) AS pass_through
FROM changes c
JOIN prices b USING (sku, change_day)
JOIN prices a USING (sku, change_day)
WHERE a.afterwards AND NOT b.afterwards AND a.price > 0 AND b.price > 0
