WITH starts AS (
    SELECT facility, sku, registered_at::DATE AS valid_from, max(sku_cost) AS cost
    FROM cost_changes
    WHERE facility IN ('LIMA', 'TRUJILLO') AND sku IS NOT NULL AND registered_at IS NOT NULL
      AND sku_cost IS NOT NULL
    GROUP BY facility, sku, valid_from
    QUALIFY cost IS DISTINCT FROM lag(cost) OVER (PARTITION BY facility, sku ORDER BY valid_from)
)
SELECT facility, sku, valid_from, lead(valid_from) OVER versions - 1 AS valid_to, cost AS sku_cost,
       row_number() OVER versions::INT AS version_number
FROM starts
WINDOW versions AS (PARTITION BY facility, sku ORDER BY valid_from)
