SELECT site, product_link, effective_day + age AS price_day, max(effective_day) AS observed_day,
       arg_min(price, age) AS current_price, min(age) AS age_days
FROM (SELECT *, unnest(range(8))::INT AS age FROM observed_prices)
WHERE price_day <= DATE '2022-05-01'
GROUP BY ALL
