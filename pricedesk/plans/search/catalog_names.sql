SELECT external_id AS sku,
       upper(regexp_replace(strip_accents(trim(description, ' ')), '[^A-Za-z0-9 "]', '', 'g'))
           AS product
FROM logistics_skus
WHERE company_id = 'STOREPE'
