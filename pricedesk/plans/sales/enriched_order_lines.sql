SELECT l.line_id, l.order_day, l.sold_sku, l.sku, l.is_pack, l.is_combo, l.pack_qty, l.units,
       l.revenue, l.gross_value, l.net_value,
       coalesce(m.category, w.category, l.category) AS category,
       coalesce(m.description, w.description, l.description) AS description,
       coalesce(m.product_family, w.product_family) AS product_family,
       coalesce(m.brand, w.brand) AS brand,
       if(starts_with(t.tier, 'mayorista'), 'Mayorista', 'No Mayorista') AS customer_cluster,
       (p.campaign IS NOT NULL)::INT AS in_promo,
       coalesce(p.campaign, 'sin_promo') AS campaign,
       p.regular_price,
       (s.nbo IS NOT NULL)::INT AS is_nbo,
       s.abc_class,
       c.sku_cost * l.quantity::DECIMAL(19, 3) AS line_cost
FROM line_components l
LEFT JOIN product_master m ON m.sku = l.sku
LEFT JOIN (SELECT * FROM logistics_records WHERE (SELECT basic FROM edition)) w ON w.sku = l.sku
LEFT JOIN leader_tiers t ON t.leader_id = l.leader_id AND t.calendar_month = l.order_month
LEFT JOIN effective_promotions p
       ON p.promo_day = l.order_day AND p.state_code = l.facility
      AND p.sku = coalesce(l.item_pack_sku, l.sold_sku)
LEFT JOIN supply_stock s
       ON s.calendar_date = l.order_day AND s.sku = l.sku AND s.facility = l.facility
LEFT JOIN cost_validity_intervals c
       ON c.sku = l.sold_sku AND l.order_day BETWEEN c.valid_from AND c.valid_to
