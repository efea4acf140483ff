SELECT line_id, order_day, sold_sku, sku, is_pack, is_combo, pack_qty, units, revenue,
       gross_value, net_value
FROM line_components
