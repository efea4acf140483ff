WITH members AS (
    SELECT order_id, sku, count(*) OVER (PARTITION BY sku) AS baskets
    FROM counted_lines
    WHERE quantity > 0 AND item_pack_sku IS NULL
      AND sku NOT IN (SELECT pack_sku FROM pack_components)
    GROUP BY order_id, sku
), pairs AS (
    SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_baskets, a.baskets AS a_baskets,
           b.baskets AS b_baskets
    FROM members a
    JOIN members b ON a.order_id = b.order_id AND a.sku < b.sku
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT *, pair_baskets * (SELECT count(DISTINCT order_id) FROM members) / (a_baskets * b_baskets)
              AS lift
FROM pairs
WHERE NOT EXISTS (SELECT 1 FROM pack_components x JOIN pack_components y USING (pack_sku)
                  WHERE x.component_sku = sku_a AND y.component_sku = sku_b)
