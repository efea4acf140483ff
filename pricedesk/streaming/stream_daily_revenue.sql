SELECT order_day, sku, count(*) AS line_count, sum(l.quantity) AS quantity,
       sum(l.revenue) AS revenue,
       round((sum(l.revenue) / nullif(sum(l.quantity), 0))::DECIMAL(38, 10), 2) AS unit_price
FROM counted_lines l
GROUP BY ALL
