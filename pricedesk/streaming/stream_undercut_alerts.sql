SELECT DISTINCT line_id, competitor, order_day, l.sku,
       round((gross_value / quantity)::DECIMAL(38, 10), 2) AS own_price, competitor_price,
       own_price - competitor_price AS gap
FROM shelf_lines l
JOIN curated_current_prices p ON p.sku = l.sku AND p.effective_day = l.order_day
WHERE 10 * own_price > 11 * competitor_price AND own_price <= 2 * competitor_price
