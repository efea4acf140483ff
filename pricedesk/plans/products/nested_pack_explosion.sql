WITH RECURSIVE reach(pack_sku, inner_sku) AS (
    SELECT pack_sku, component_sku FROM pack_components
    UNION
    SELECT r.pack_sku, p.component_sku FROM reach r JOIN pack_components p ON p.pack_sku = inner_sku
), broken AS (
    SELECT pack_sku FROM reach
    WHERE inner_sku IN (SELECT pack_sku FROM reach WHERE pack_sku = inner_sku)
), paths(pack_sku, inner_sku, units, depth) AS (
    SELECT pack_sku, component_sku, coalesce(qty, 1)::DOUBLE, 1
    FROM pack_components
    WHERE pack_sku NOT IN (SELECT pack_sku FROM broken)
    UNION ALL
    SELECT w.pack_sku, p.component_sku, units * coalesce(qty, 1), depth + 1
    FROM paths w JOIN pack_components p ON p.pack_sku = inner_sku
)
SELECT pack_sku, inner_sku AS leaf_sku, sum(units) AS leaf_units, count(*) AS path_count,
       max(depth) AS max_depth
FROM paths
WHERE inner_sku NOT IN (SELECT pack_sku FROM pack_components)
GROUP BY ALL
