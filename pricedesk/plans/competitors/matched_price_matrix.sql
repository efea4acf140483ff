SELECT sku, effective_day, description,
       max(regular_price) FILTER (competitor = 'A') AS a_regular_price,
       max(current_price) FILTER (competitor = 'A') AS a_current_price,
       max(card_price) FILTER (competitor = 'A') AS a_card_price,
       max(regular_price) FILTER (competitor = 'B') AS b_regular_price,
       max(current_price) FILTER (competitor = 'B') AS b_current_price,
       max(card_price) FILTER (competitor = 'B') AS b_card_price
FROM best_name_match m
LEFT JOIN competitor_scrapes s ON s.product_link = m.product_link AND s.site IN ('A', 'B')
GROUP BY sku, effective_day, description
