SELECT sku, l.product_link,
       count(DISTINCT effective_day) FILTER (current_price > 0) AS priced_days,
       max(effective_day) FILTER (current_price > 0) AS last_priced_day,
       CASE WHEN last_priced_day >= DATE '2022-04-24' THEN 'fresh'
            WHEN count(s.site) > 0 THEN 'stale'
            WHEN rtrim(trim(l.product_link, ' '), '/') IN
                 (SELECT rtrim(trim(product_link, ' '), '/') FROM competitor_scrapes)
                THEN 'mistyped'
            ELSE 'dead' END AS link_state
FROM curated_links l
LEFT JOIN competitor_scrapes s
       ON l.product_link = s.product_link || CASE s.site WHEN 'A' THEN '' WHEN 'B' THEN '/' END
WHERE sku IS NOT NULL AND l.product_link IS NOT NULL
GROUP BY sku, l.product_link
