-- A path stops at a product with its own cost, at a single product, or where it meets itself.
WITH RECURSIVE own AS (
    SELECT sku, sku_cost FROM cost_validity_intervals
    WHERE DATE '2022-05-01' BETWEEN valid_from AND valid_to AND sku_cost IS NOT NULL
), opened AS (
    SELECT * FROM pack_components WHERE pack_sku NOT IN (SELECT sku FROM own)
), paths(pack_sku, sku, units, above) AS (
    SELECT DISTINCT pack_sku, pack_sku, 1::DOUBLE, []::VARCHAR[] FROM pack_components
    UNION ALL
    SELECT w.pack_sku, p.component_sku, units * coalesce(qty, 1), list_append(above, w.sku)
    FROM paths w JOIN opened p ON p.pack_sku = w.sku
    WHERE NOT list_contains(above, w.sku)
), ends AS (
    SELECT pack_sku, bool_and(sku_cost IS NOT NULL) AS resolved, sum(units * sku_cost) AS cost,
           max(len(above))::INT AS depth
    FROM paths w
    LEFT JOIN own USING (sku)
    WHERE list_contains(above, w.sku) OR w.sku NOT IN (SELECT pack_sku FROM opened)
    GROUP BY pack_sku
)
SELECT pack_sku,
       CASE WHEN NOT resolved THEN 'unresolved' WHEN depth = 0 THEN 'own' ELSE 'components' END
           AS origin,
       if(resolved, cost, NULL) AS pack_cost, if(resolved, depth, NULL) AS cost_depth
FROM ends
