WITH counted AS (
    SELECT order_month, is_nbo, abc_class, sku, coalesce(allocated_revenue, 0) AS amount,
           (a_current_price IS NOT NULL)::INT + (b_current_price IS NOT NULL)::INT AS prices
    FROM reported_sales
    JOIN compared_prices USING (row_id)
)
SELECT order_month, is_nbo, abc_class, count(DISTINCT sku) AS sku_count,
       count(DISTINCT sku) FILTER (prices > 0) AS covered_skus, sum(amount) AS revenue,
       sum(if(prices > 0, amount, 0)) AS covered_revenue,
       sum(if(prices = 2, amount, 0)) AS both_revenue,
       covered_revenue / nullif(revenue, 0) AS coverage
FROM counted
GROUP BY order_month, is_nbo, abc_class
