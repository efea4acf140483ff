WITH shelf AS (
    SELECT sku, order_day, round(max(gross_value / quantity)::DECIMAL(38, 10), 2) AS price
    FROM shelf_lines
    GROUP BY ALL
), moves AS (
    SELECT sku, competitor, effective_day AS move_day, competitor_price,
           lag(competitor_price) OVER (PARTITION BY sku, competitor ORDER BY effective_day)
               AS earlier
    FROM curated_current_prices
    WHERE competitor_price > 0
    QUALIFY 20 * abs(competitor_price - earlier) >= earlier
), started AS (
    SELECT m.sku, competitor, move_day, if(competitor_price > earlier, 'up', 'down') AS direction,
           arg_max(s.price, s.order_day) AS own_price_before
    FROM moves m
    JOIN shelf s ON s.sku = m.sku AND s.order_day < move_day
    GROUP BY ALL
)
SELECT m.*, min(s.order_day) AS response_day, arg_min(s.price, s.order_day) AS own_price_after,
       min(s.order_day - move_day)::INT AS lag_days
FROM started m
LEFT JOIN shelf s
       ON s.sku = m.sku AND s.order_day BETWEEN move_day AND move_day + 14
      AND if(direction = 'up', 20, -20) * (s.price - own_price_before) >= own_price_before
      AND s.price <> own_price_before
GROUP BY ALL
