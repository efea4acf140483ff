WITH key_days AS (
    SELECT s.sku, calendar_date, unnest(['A', 'B']) AS competitor,
           unnest([a_current_price, b_current_price]) AS price
    FROM supply_stock s
    LEFT JOIN competitor_price_matrix m ON m.sku = s.sku AND m.effective_day = s.calendar_date
    WHERE facility = 'LIMA' AND nbo IS NOT NULL AND calendar_date >= DATE '2022-01-01'
)
SELECT sku, competitor, count(*) AS key_days, count(*) FILTER (price > 0) AS priced_days,
       max(calendar_date) FILTER (price > 0) AS last_priced_day,
       max(calendar_date) - last_priced_day AS days_blind
FROM key_days
GROUP BY sku, competitor
