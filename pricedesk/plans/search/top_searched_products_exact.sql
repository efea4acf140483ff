WITH totals AS (
    SELECT sku, product, sum(estimated_searches) AS estimated_searches
    FROM search_demand_estimates e
    WHERE e.estimated_searches IS NOT NULL
    GROUP BY ALL
), summed AS (
    SELECT *, nullif(sum(estimated_searches) OVER (), 0) AS total,
           sum(estimated_searches) OVER (ORDER BY estimated_searches DESC, sku, product) AS so_far
    FROM totals
)
SELECT sku, product, estimated_searches, estimated_searches / total AS search_share,
       so_far / total AS cumulative_share
FROM summed
WHERE sign(total) * (4 * total - 5 * so_far) >= 0
