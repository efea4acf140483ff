SELECT line_id, order_day, l.sku, quantity, net_value, sku_cost,
       sku_cost * quantity::DECIMAL(19, 3) AS line_cost
FROM counted_lines l
LEFT JOIN cost_validity_intervals c ON c.sku = l.sku AND order_day BETWEEN valid_from AND valid_to
