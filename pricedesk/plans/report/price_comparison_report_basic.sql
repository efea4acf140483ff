-- using edition = basic_edition
-- using competitor_price_matrix = curated_price_matrix
SELECT order_day, sku, customer_cluster, sold_sku, campaign, pack_qty, is_pack, is_combo,
       in_promo, regular_price, is_nbo, abc_class, category, description,
       description || ' (' || sku || ')' AS sku_label, product_family, brand, units, revenue,
       month_avg_price, revenue_share, allocated_revenue, simulated_list_revenue, unit_price,
       list_price, simulated_list_price, list_revenue, discount, discount_valued,
       COLUMNS('^[ab]_.*'), COLUMNS('^prev_.*_price.*'),
       month(order_day)::INT AS month_number, weekofyear(order_day)::INT AS week_number
FROM reported_sales
JOIN simulated_prices USING (row_id)
JOIN compared_prices USING (row_id)
JOIN earlier_values USING (row_id)
