WITH sums AS (
    SELECT order_day, sku, customer_cluster, sold_sku, campaign, pack_qty, is_pack, is_combo,
           in_promo, regular_price, is_nbo, abc_class, category, description, product_family, brand,
           sum(units) AS units, sum(revenue) AS revenue, sum(line_cost) AS total_cost,
           sum(gross_value) AS gross_revenue, sum(net_value) AS net_revenue
    FROM enriched_order_lines
    GROUP BY ALL
), months AS (
    SELECT sku, date_trunc('month', order_day) AS order_month,
           sum(if(is_pack = 1, 0, units)) AS units,
           sum(if(is_pack = 1, 0, revenue)) AS revenue,
           sum(if(is_pack = 1, 0, total_cost)) AS cost
    FROM sums
    GROUP BY ALL
)
SELECT s.*,
       round((s.net_revenue / nullif(s.units, 0))::DECIMAL(38, 10), 2) AS net_unit_price,
       round(net_unit_price * 0.92, 2) AS implied_price,
       if(m.units = 0, 0, round((m.revenue / m.units)::DECIMAL(38, 10), 2)) AS month_avg_price,
       if(m.units = 0, 0, round((m.cost / m.units)::DECIMAL(38, 10), 2)) AS month_avg_cost
FROM sums s
JOIN months m ON m.sku = s.sku AND m.order_month = date_trunc('month', s.order_day)
