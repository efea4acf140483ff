SELECT campaign, customer_cluster, min(order_day) AS first_day, max(order_day) AS last_day,
       count(DISTINCT sku) AS sku_count, sum(units) AS units, sum(allocated_revenue) AS revenue,
       sum(discount_valued) AS declared_discount,
       sum(round(simulated_list_revenue::DECIMAL(38, 10), 2) - allocated_revenue)
           AS simulated_discount,
       sum(allocated_revenue - allocated_cost) AS margin
FROM reported_sales
JOIN simulated_prices USING (row_id)
WHERE in_promo = 1
GROUP BY campaign, customer_cluster
