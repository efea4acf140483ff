SELECT sku_number::VARCHAR AS sku, category, description, product_family, brand
FROM logistics_skus
WHERE company_id = 'STOREPE' AND sku_number IS NOT NULL
QUALIFY record_id = max(record_id) OVER (PARTITION BY sku_number)
