WITH outcomes AS (
    SELECT created_at::DATE AS order_day, gross_value,
           CASE WHEN row_number() OVER (PARTITION BY line_id) > 1 THEN 'repeat'
                WHEN country IS NULL OR order_status IS NULL OR quantity IS NULL
                     OR gross_value IS NULL OR net_value IS NULL THEN 'missing_field'
                WHEN quantity = 0 THEN 'zero_quantity'
                WHEN sku NOT IN (SELECT sku FROM product_master)
                     AND sku NOT IN (SELECT pack_sku FROM pack_components) THEN 'unknown_sku'
                ELSE 'accepted' END AS outcome
    FROM order_lines
)
SELECT order_day, outcome, count(*) AS line_count, sum(gross_value) AS gross_total
FROM outcomes
GROUP BY ALL
