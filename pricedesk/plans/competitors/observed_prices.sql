SELECT site, product_link, effective_day, max(current_price) AS price
FROM competitor_scrapes
WHERE current_price > 0
GROUP BY ALL
