WITH ours AS (
    SELECT sku, order_day,
           round((sum(allocated_revenue) / sum(units))::DECIMAL(38, 10), 2) AS own_price
    FROM pack_revenue_allocation
    WHERE is_pack = 0 AND allocated_revenue > 0 AND units > 0
    GROUP BY ALL
), links AS (
    SELECT sku, product_link FROM curated_links UNION SELECT sku, product_link FROM best_name_match
), readings AS (
    SELECT sku, site, effective_day AS order_day,
           unnest(['regular', 'current', 'card']) AS price_kind,
           unnest([regular_price, current_price, card_price]) AS reading
    FROM links l JOIN competitor_scrapes s ON rtrim(l.product_link, '/') = rtrim(s.product_link, '/')
), theirs AS (
    SELECT sku, order_day, site, price_kind, max(reading) AS price FROM readings GROUP BY ALL
)
SELECT order_day, sku, price_kind, own_price, count(*) AS rival_count, min(price) AS lowest_price,
       max(price) AS highest_price, first(site ORDER BY price, site) AS cheapest_site,
       1 + count(*) FILTER (price < own_price) AS own_rank
FROM ours JOIN theirs USING (sku, order_day)
WHERE own_price BETWEEN price * 0.5 AND price * 2
GROUP BY ALL
