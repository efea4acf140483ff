WITH history AS (
    SELECT r.row_id, r.units, h.row_id AS position, h.unit_price, h.unit_cost,
           r.order_day - h.order_day >= 7 AS week_old,
           h.order_day <= r.order_day - INTERVAL 1 MONTH AS month_old
    FROM allocated_sales r
    JOIN allocated_sales h USING (sku, customer_cluster, is_pack, is_combo)
    WHERE r.order_day - h.order_day BETWEEN 0 AND 60
)
SELECT row_id,
       arg_max(unit_price, position) FILTER (week_old) AS prev_week_price,
       arg_max(unit_price, position) FILTER (month_old) AS prev_month_price,
       arg_max(unit_cost, position) FILTER (week_old) AS prev_week_cost,
       arg_max(unit_cost, position) FILTER (month_old) AS prev_month_cost,
       round(prev_week_price * units, 2) AS prev_week_price_valued,
       round(prev_month_price * units, 2) AS prev_month_price_valued,
       round(prev_week_cost * units, 2) AS prev_week_cost_valued,
       round(prev_month_cost * units, 2) AS prev_month_cost_valued
FROM history
GROUP BY row_id, units
