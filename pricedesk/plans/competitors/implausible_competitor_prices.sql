WITH pairs AS (
    SELECT s.sku, order_day, unit_price, unnest(['A', 'B']) AS competitor,
           unnest([a_current_price, b_current_price]) AS price
    FROM allocated_sales s
    JOIN competitor_price_matrix m ON m.sku = s.sku AND m.effective_day = s.order_day
    WHERE unit_price > 0
), checked AS (
    SELECT *, unit_price > 2 * price AS too_low, 2 * unit_price < price AS too_high
    FROM pairs
    WHERE price IS NOT NULL
)
SELECT sku, competitor, count(*) AS compared_rows,
       count(*) FILTER (too_low) AS too_low_rows, count(*) FILTER (too_high) AS too_high_rows,
       min(order_day) FILTER (too_low OR too_high) AS first_rejected_day,
       max(order_day) FILTER (too_low OR too_high) AS last_rejected_day
FROM checked
GROUP BY sku, competitor
HAVING too_low_rows + too_high_rows > 0
