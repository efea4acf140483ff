SELECT l.* EXCLUDE (sku), l.sku AS sold_sku, coalesce(p.component_sku, l.sku) AS sku,
       (p.pack_sku IS NOT NULL OR l.item_pack_sku IS NOT NULL)::INT AS is_pack,
       coalesce(p.is_combo,
                (SELECT max(is_combo) FROM pack_components WHERE pack_sku = l.item_pack_sku),
                0) AS is_combo,
       coalesce(p.qty,
                (SELECT max(qty) FROM pack_components WHERE pack_sku = l.item_pack_sku),
                1) AS pack_qty,
       l.quantity::DECIMAL(19, 3) * coalesce(p.qty, 1) AS units
FROM counted_lines l
LEFT JOIN pack_components p ON p.pack_sku = l.sku
