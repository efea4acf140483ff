SELECT site, product_link, effective_day, scraped_at, regular_price, current_price, card_price
FROM competitor_scrapes
WHERE current_price > 0
QUALIFY row_number() OVER (
    PARTITION BY site, product_link, effective_day
    ORDER BY scraped_at DESC, current_price DESC, regular_price DESC NULLS LAST,
             card_price DESC NULLS LAST) = 1
