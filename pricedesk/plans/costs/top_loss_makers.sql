SELECT date_trunc('month', order_day)::DATE AS order_month, sku,
       row_number() OVER ranking::INT AS loss_rank,
       count(*) AS loss_lines, sum(quantity) AS loss_quantity, sum(line_cost - net_value) AS loss
FROM order_line_costs
WHERE quantity > 0 AND net_value < line_cost
GROUP BY order_month, sku
WINDOW ranking AS (PARTITION BY order_month ORDER BY sum(line_cost - net_value) DESC, sku)
QUALIFY loss_rank <= 20
