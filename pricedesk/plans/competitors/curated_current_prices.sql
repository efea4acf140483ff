SELECT sku, effective_day, unnest(['A', 'B']) AS competitor,
       unnest([a_current_price, b_current_price]) AS competitor_price
FROM curated_price_matrix
