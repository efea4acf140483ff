SELECT k.sku, coalesce(m.category, w.category) AS category,
       coalesce(m.description, w.description) AS description,
       coalesce(m.product_family, w.product_family) AS product_family,
       coalesce(m.brand, w.brand) AS brand,
       CASE WHEN m.sku IS NOT NULL THEN 'master' WHEN w.sku IS NOT NULL THEN 'logistics'
            ELSE 'unknown' END AS origin,
       coalesce(m.description, w.description) || ' (' || k.sku || ')' AS sku_label
FROM (SELECT sku FROM order_lines UNION SELECT component_sku FROM pack_components) k
LEFT JOIN product_master m ON m.sku = k.sku
LEFT JOIN logistics_records w ON w.sku = k.sku
