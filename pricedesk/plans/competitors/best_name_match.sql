SELECT sku, description, if(contains(product_link, 'rival-a'), 'A', 'B') AS competitor,
       competitor_sku, competitor_description, product_link, similarity_score,
       (length(description) - length(competitor_description))::INT AS length_diff
FROM name_matches
WHERE similarity_score IS NOT NULL
  AND sku IN (SELECT sku FROM product_master WHERE sku_status NOT IN ('YAPA', 'PACK'))
  AND sku NOT IN (SELECT component_sku FROM pack_components WHERE qty IS NOT NULL)
  AND NOT contains(description, 'YAPA') AND NOT contains(description, '+')
  AND (NOT contains(description, 'PACK') OR contains(description, 'DOYPACK'))
QUALIFY row_number() OVER (
    PARTITION BY sku
    ORDER BY length_diff NULLS LAST, competitor_sku NULLS LAST, product_link NULLS LAST,
             description, competitor_description NULLS LAST, similarity_score DESC) = 1
