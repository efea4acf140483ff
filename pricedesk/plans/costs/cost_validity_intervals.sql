SELECT sku, registered_at::DATE AS registered_day,
       if(row_number() OVER log = 1, DATE '2021-01-01', registered_day) AS valid_from,
       lead(registered_at::DATE - 1, 1, DATE '2022-05-01') OVER log AS valid_to,
       sku_cost, tax
FROM cost_changes
WHERE facility = 'LIMA' AND sku IS NOT NULL AND registered_at IS NOT NULL
WINDOW log AS (PARTITION BY sku ORDER BY registered_at::DATE, sku_cost NULLS FIRST, tax NULLS FIRST)
