WITH totals AS (
    SELECT promo_filter, sku, product, sum(estimated_searches) AS estimated_searches
    FROM estimates_by_promo e
    WHERE e.estimated_searches IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, round((estimated_searches / nullif(sum(estimated_searches) OVER whole, 0))
                    ::DECIMAL(38, 12), 4) AS search_share
    FROM totals
    WINDOW whole AS (PARTITION BY promo_filter)
)
SELECT *, sum(search_share) OVER ranking AS cumulative_share
FROM shares
WINDOW ranking AS (PARTITION BY promo_filter ORDER BY estimated_searches DESC, sku, product)
QUALIFY cumulative_share <= 0.8
