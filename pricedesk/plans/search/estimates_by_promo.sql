WITH matches AS (
    SELECT *, unnest(['ALL', is_promo]) AS promo_filter FROM search_cart_matches
), pairs AS (
    SELECT DISTINCT promo_filter, search_term, facility_id, sku, product,
           count(*) OVER (PARTITION BY promo_filter, search_term, facility_id) AS term_matches,
           sum(quantity) OVER (PARTITION BY promo_filter, sku, facility_id) AS sku_quantity
    FROM matches
)
SELECT *, sum(sku_quantity) OVER (PARTITION BY promo_filter, search_term) AS term_quantity,
       round((sku_quantity / nullif(term_quantity, 0))::DECIMAL(38, 10), 2) AS quantity_share,
       term_matches * quantity_share AS estimated_searches
FROM pairs
