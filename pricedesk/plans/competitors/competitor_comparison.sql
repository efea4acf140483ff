SELECT order_day, sku, customer_cluster, sold_sku, campaign, pack_qty, is_pack, is_combo,
       in_promo, regular_price, is_nbo, abc_class, category, description,
       unit_price, discount, c.* EXCLUDE (row_id)
FROM allocated_sales s
JOIN compared_prices c ON c.row_id = s.row_id
