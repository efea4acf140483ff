WITH states (facility, feed, state_code) AS (
    VALUES ('LIMA', 'tracking', 'LIMA'), ('LIMA', 'offers', 'LIMA'),
           ('TRUJILLO', 'tracking', 'TJL'), ('TRUJILLO', 'offers', 'TRJ')
), promoted AS (
    SELECT DISTINCT facility, sku, promo_day
    FROM daily_promotions JOIN states USING (feed, state_code)
    WHERE campaign IS NOT NULL
), costs AS (
    SELECT facility, sku, sku_cost,
           if(row_number() OVER log = 1, DATE '2021-01-01', registered_at::DATE) AS valid_from,
           lead(registered_at::DATE - 1, 1, DATE '2022-05-01') OVER log AS valid_to
    FROM cost_changes
    WHERE registered_at IS NOT NULL
    WINDOW log AS (
        PARTITION BY facility, sku
        ORDER BY registered_at::DATE, sku_cost NULLS FIRST, tax NULLS FIRST)
), months AS (
    SELECT coalesce(l.facility, 'LIMA') AS facility, l.sku,
           date_trunc('month', created_at)::DATE AS order_month,
           sum(quantity) AS units, sum(gross_value) AS gross_revenue,
           coalesce(sum(quantity) FILTER (promo_day IS NOT NULL), 0) AS promo_units,
           sum(gross_value - sku_cost * quantity::DECIMAL(19, 3)) AS margin,
           sum(gross_value) / sum(quantity) AS unit_price
    FROM order_lines l
    LEFT JOIN promoted p ON p.facility = l.facility AND p.sku = l.sku AND promo_day = created_at::DATE
    LEFT JOIN costs c ON c.facility = coalesce(l.facility, 'LIMA') AND c.sku = l.sku
                     AND created_at::DATE BETWEEN valid_from AND valid_to
    WHERE coalesce(l.facility, 'LIMA') IN ('LIMA', 'TRUJILLO') AND country = 'PE'
      AND order_status <> 'CANCEL' AND created_at >= DATE '2021-11-01'
      AND quantity > 0 AND gross_value > 0 AND item_pack_sku IS NULL
    GROUP BY ALL
)
SELECT m.*, m.unit_price / home.unit_price AS price_index
FROM months m
LEFT JOIN months home ON home.facility = 'LIMA' AND (home.sku, home.order_month) = (m.sku, m.order_month)
