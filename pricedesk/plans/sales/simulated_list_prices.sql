SELECT order_day, sku, customer_cluster, sold_sku, campaign, pack_qty, is_pack, is_combo,
       in_promo, regular_price, is_nbo, abc_class, category, description,
       unit_price, list_price, simulated_list_price, simulated_list_revenue
FROM allocated_sales
JOIN simulated_prices USING (row_id)
