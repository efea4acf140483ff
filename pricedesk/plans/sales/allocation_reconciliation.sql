WITH booked AS (
    SELECT order_day, sku AS sold_sku, coalesce(sum(revenue), 0) AS booked_revenue
    FROM counted_lines
    GROUP BY ALL
), allocated AS (
    SELECT order_day, sold_sku, count(DISTINCT sku) AS component_count,
           coalesce(sum(allocated_revenue), 0) AS allocated_revenue
    FROM allocated_sales
    GROUP BY ALL
)
SELECT order_day, sold_sku, component_count, booked_revenue, allocated_revenue,
       allocated_revenue - booked_revenue AS difference
FROM booked
JOIN allocated USING (order_day, sold_sku)
WHERE difference NOT BETWEEN -0.05 AND 0.05
