WITH amounts AS (
    SELECT order_month, category, product_family, brand, sku, allocated_revenue, allocated_cost,
           allocated_revenue IS NOT NULL AND allocated_cost IS NOT NULL AS costed
    FROM reported_sales
)
SELECT (3 - grouping(category) - grouping(product_family) - grouping(brand))::INT AS detail_level,
       order_month, category, product_family, brand, count(DISTINCT sku) AS sku_count,
       coalesce(sum(allocated_revenue), 0) AS revenue,
       sum(if(costed, allocated_revenue, 0)) AS costed_revenue,
       sum(if(costed, allocated_cost, 0)) AS total_cost,
       costed_revenue - total_cost AS margin, margin / nullif(costed_revenue, 0) AS margin_rate
FROM amounts
GROUP BY order_month, ROLLUP (category, product_family, brand)
