WITH prices AS (
    SELECT sku, order_month, round((sum(gross_value) / sum(quantity))::DECIMAL(38, 10), 2) AS price
    FROM shelf_lines
    GROUP BY ALL
)
SELECT pack_sku, p.order_month, p.price AS pack_price, count(*) AS component_count,
       count(c.price) AS priced_components,
       if(priced_components = component_count, round(sum(c.price * coalesce(qty, 1)), 2), NULL)
           AS separate_price,
       separate_price - p.price AS saving
FROM pack_components
JOIN prices p ON p.sku = pack_sku
LEFT JOIN prices c ON c.sku = component_sku AND c.order_month = p.order_month
GROUP BY pack_sku, p.order_month, p.price
