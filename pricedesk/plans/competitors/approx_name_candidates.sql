WITH names AS (
    SELECT true AS ours, sku AS id, description FROM product_master
    UNION ALL
    SELECT false, product_link, max(competitor_description)
    FROM name_matches WHERE product_link IS NOT NULL GROUP BY product_link
), cleaned AS (
    SELECT *, upper(regexp_replace(strip_accents(description), '[^A-Za-z0-9 "]', '', 'g')) AS name
    FROM names
), words AS (
    SELECT *, count(*) OVER (PARTITION BY ours, id) AS size
    FROM (SELECT DISTINCT ours, id, unnest(string_split(name, ' ')) AS word FROM cleaned)
    WHERE word <> ''
)
SELECT a.id AS sku, b.id AS product_link, count(*) / (a.size + b.size - count(*)) AS word_overlap,
       EXISTS (SELECT 1 FROM name_matches m WHERE m.sku = a.id AND m.product_link = b.id)
           AS already_proposed
FROM words a
JOIN words b ON a.word = b.word AND a.ours AND NOT b.ours
GROUP BY a.id, b.id, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
