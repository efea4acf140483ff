SELECT order_month, count(*) AS line_count,
       count(*) - count(m.sku) AS no_master,
       count(*) - count(t.tier) AS no_tier,
       count(*) - count(s.sku) AS no_stock,
       count(*) - count(c.sku_cost) AS no_cost,
       count(*) - count(l.facility) AS no_facility,
       count(p.pack_sku) AS ambiguous_pack
FROM counted_lines l
LEFT JOIN product_master m ON m.sku = l.sku
LEFT JOIN leader_tiers t ON t.leader_id = l.leader_id AND t.calendar_month = l.order_month
LEFT JOIN supply_stock s
       ON s.sku = l.sku AND s.calendar_date = l.order_day AND s.facility = l.facility
LEFT JOIN cost_validity_intervals c
       ON c.sku = l.sku AND l.order_day BETWEEN c.valid_from AND c.valid_to
LEFT JOIN (SELECT pack_sku FROM pack_components GROUP BY pack_sku HAVING count(*) > 1) p
       ON p.pack_sku = l.item_pack_sku
GROUP BY order_month
