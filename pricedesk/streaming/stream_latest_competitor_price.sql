SELECT site, product_link, effective_day, regular_price, current_price, card_price,
       lag(effective_day) OVER page AS previous_day, lag(current_price) OVER page AS previous_price
FROM competitor_scrapes_upsert
WINDOW page AS (PARTITION BY site, product_link ORDER BY effective_day)
QUALIFY lead(effective_day) OVER page IS NULL
