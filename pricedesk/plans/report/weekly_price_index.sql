WITH compared AS (
    SELECT week_start, category, sku, allocated_revenue,
           unnest(['A', 'A', 'A', 'B', 'B', 'B']) AS competitor,
           unnest(['regular', 'current', 'card', 'regular', 'current', 'card']) AS price_kind,
           unnest([a_regular_valued, a_current_valued, a_card_valued,
                   b_regular_valued, b_current_valued, b_card_valued]) AS valued
    FROM reported_sales
    JOIN compared_prices USING (row_id)
    WHERE units > 0 AND allocated_revenue IS NOT NULL
)
SELECT week_start, category, competitor, price_kind, count(DISTINCT sku) AS sku_count,
       sum(allocated_revenue) AS own_revenue, sum(valued) AS competitor_revenue,
       100 * sum(allocated_revenue) / nullif(sum(valued), 0) AS price_index
FROM compared
WHERE valued IS NOT NULL
GROUP BY ALL
