WITH items AS (
    SELECT category, sku, customer_cluster, date_trunc('month', order_day)::DATE AS month,
           sum(units) AS units, sum(allocated_revenue) AS revenue, sum(allocated_cost) AS cost
    FROM pack_revenue_allocation a
    WHERE a.units > 0 AND allocated_revenue IS NOT NULL AND allocated_cost IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT coalesce(n.month, (o.month + INTERVAL 1 MONTH)::DATE) AS order_month,
           coalesce(n.category, o.category) AS category, n.units + o.units IS NOT NULL AS continuing,
           n.units, o.units AS old_units, n.revenue - n.cost AS new, o.revenue - o.cost AS old,
           n.revenue - round((o.revenue * n.units / o.units)::DECIMAL(38, 8), 2) AS by_price,
           round((o.cost * n.units / o.units)::DECIMAL(38, 8), 2) - n.cost AS by_cost
    FROM items n
    FULL JOIN items o ON n.category IS NOT DISTINCT FROM o.category AND n.sku = o.sku
                     AND n.customer_cluster = o.customer_cluster
                     AND n.month = o.month + INTERVAL 1 MONTH
), effects AS (
    SELECT order_month, category,
           coalesce(sum(old), 0) AS previous_margin, coalesce(sum(new), 0) AS margin,
           coalesce(sum(by_price), 0) AS price_effect, coalesce(sum(by_cost), 0) AS cost_effect,
           coalesce(round((sum(old) FILTER (continuing) * sum(units - old_units)
                           / sum(old_units) FILTER (continuing))::DECIMAL(38, 8), 2), 0)
               AS volume_effect,
           coalesce(sum(coalesce(new, -old)) FILTER (NOT continuing), 0) AS assortment_effect
    FROM paired
    WHERE order_month BETWEEN DATE '2022-02-01' AND DATE '2022-04-01'
    GROUP BY ALL
)
SELECT * EXCLUDE (assortment_effect),
       margin - previous_margin - price_effect - cost_effect - volume_effect - assortment_effect
           AS mix_effect,
       assortment_effect
FROM effects
