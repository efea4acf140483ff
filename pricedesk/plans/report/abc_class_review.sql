WITH products AS (
    SELECT sku, sum(allocated_revenue) AS regular_revenue
    FROM reported_sales
    WHERE in_promo = 0
    GROUP BY sku
    HAVING regular_revenue > 0
), ranked AS (
    SELECT *, row_number() OVER ranking AS revenue_rank,
           sum(regular_revenue) OVER ranking AS so_far, sum(regular_revenue) OVER () AS total
    FROM products
    WINDOW ranking AS (ORDER BY regular_revenue DESC, sku)
)
SELECT sku, regular_revenue, revenue_rank, so_far / total AS cumulative_share,
       CASE WHEN 100 * so_far <= 80 * total THEN 'A' WHEN 100 * so_far <= 95 * total THEN 'B'
            ELSE 'C' END AS computed_class,
       (SELECT abc_class FROM supply_stock s WHERE s.sku = r.sku AND facility = 'LIMA'
        ORDER BY calendar_date DESC LIMIT 1) AS stock_class
FROM ranked r
