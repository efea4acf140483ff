WITH changes AS (
    SELECT site, product_link, effective_day, lag(effective_day) OVER page AS previous_day,
           lag(price) OVER page AS previous_price, price AS new_price,
           min(effective_day) OVER page AS first_day
    FROM observed_prices
    WINDOW page AS (PARTITION BY site, product_link ORDER BY effective_day)
    QUALIFY new_price <> previous_price
)
SELECT * EXCLUDE (first_day), (new_price - previous_price) / previous_price AS change_rate,
       (effective_day - coalesce(lag(effective_day) OVER page, first_day))::INT AS days_held
FROM changes
WINDOW page AS (PARTITION BY site, product_link ORDER BY effective_day)
