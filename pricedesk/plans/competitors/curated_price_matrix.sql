SELECT sku, effective_day, max(description) AS description,
       max(regular_price) FILTER (competitor = 'A') AS a_regular_price,
       max(current_price) FILTER (competitor = 'A') AS a_current_price,
       max(card_price) FILTER (competitor = 'A') AS a_card_price,
       max(regular_price) FILTER (competitor = 'B') AS b_regular_price,
       max(current_price) FILTER (competitor = 'B') AS b_current_price,
       max(card_price) FILTER (competitor = 'B') AS b_card_price
FROM curated_links l
LEFT JOIN competitor_scrapes s
       ON l.product_link = s.product_link || CASE s.site WHEN 'A' THEN '' WHEN 'B' THEN '/' END
WHERE sku IS NOT NULL
GROUP BY sku, effective_day
