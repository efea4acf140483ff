SELECT order_day, sku, customer_cluster, sold_sku, campaign, pack_qty, is_pack, is_combo,
       in_promo, regular_price, is_nbo, abc_class, category, description,
       units, revenue_share, cost_share, allocated_revenue, allocated_cost, unit_price, unit_cost,
       list_price, list_revenue, discount, discount_valued
FROM allocated_sales
