WITH compared AS (
    SELECT week_start, category,
           unnest(['price', 'price', 'cost', 'cost']) AS metric,
           unnest(['week', 'month', 'week', 'month']) AS horizon,
           unnest([allocated_revenue, allocated_revenue, allocated_cost, allocated_cost]) AS amount,
           unnest([prev_week_price_valued, prev_month_price_valued,
                   prev_week_cost_valued, prev_month_cost_valued]) AS earlier
    FROM reported_sales
    JOIN earlier_values USING (row_id)
    WHERE units > 0
)
SELECT week_start, category, metric, horizon, count(*) AS row_count, sum(amount) AS current_amount,
       sum(earlier) AS earlier_amount, sum(amount - earlier) AS effect,
       sum(amount - earlier) / nullif(sum(earlier), 0) AS inflation_rate
FROM compared
WHERE amount IS NOT NULL AND earlier IS NOT NULL
GROUP BY ALL
