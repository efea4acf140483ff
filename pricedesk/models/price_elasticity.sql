WITH days AS (
    SELECT sku, sum(quantity) AS demand,
           round((sum(gross_value) / sum(quantity))::DECIMAL(38, 10), 2) AS price
    FROM shelf_lines
    GROUP BY sku, order_day
    HAVING price > 0
)
SELECT sku, count(*) AS day_count, regr_slope(ln(demand), ln(price)) AS elasticity,
       regr_intercept(ln(demand), ln(price)) AS intercept,
       regr_r2(ln(demand), ln(price)) AS r_squared
FROM days
GROUP BY sku
HAVING count(*) >= 10 AND count(DISTINCT demand) >= 2 AND 100 * max(price) >= 105 * min(price)
