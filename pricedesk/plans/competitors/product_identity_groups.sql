WITH RECURSIVE ties AS (
    SELECT DISTINCT sku, rtrim(trim(product_link, ' '), '/') AS page
    FROM (SELECT sku, product_link FROM curated_links
          UNION ALL
          SELECT sku, product_link FROM name_matches WHERE similarity_score BETWEEN 0.8 AND 1)
    WHERE sku IS NOT NULL AND product_link IS NOT NULL
), reach(sku, other) AS (
    SELECT sku, sku FROM ties
    UNION
    SELECT r.sku, b.sku FROM reach r JOIN ties a ON a.sku = r.other JOIN ties b ON b.page = a.page
)
SELECT r.sku, min(other) AS group_sku, count(DISTINCT other) AS sku_count,
       count(DISTINCT page) AS page_count
FROM reach r
JOIN ties t ON t.sku = r.other
GROUP BY r.sku
