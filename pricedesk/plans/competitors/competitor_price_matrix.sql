SELECT sku, effective_day, max(COLUMNS(* EXCLUDE (sku, effective_day)))
FROM (SELECT * FROM curated_price_matrix UNION ALL SELECT * FROM matched_price_matrix)
GROUP BY sku, effective_day
