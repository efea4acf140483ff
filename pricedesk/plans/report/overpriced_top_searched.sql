WITH used AS (
    SELECT *, unit_price - least(a_current_price, b_current_price) AS gap
    FROM price_comparison_report
    WHERE most_searched = 1 AND units > 0 AND coalesce(a_current_price, b_current_price) IS NOT NULL
      AND order_day BETWEEN DATE '2022-03-31' AND DATE '2022-04-30'
)
SELECT sku, estimated_searches, count(DISTINCT order_day) AS compared_days,
       count(DISTINCT order_day) FILTER (gap > 0) AS dearer_days, max(gap) AS largest_gap,
       round(sum(gap * units) FILTER (gap > 0), 2) AS excess_revenue
FROM used
GROUP BY sku, estimated_searches
HAVING max(gap) > 0
