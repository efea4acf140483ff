-- row_id numbers the rows in the order of their key.
WITH weighed AS (
    SELECT *,
           row_number() OVER (ORDER BY
               order_day, sku, customer_cluster, sold_sku, campaign, pack_qty, is_pack, is_combo,
               in_promo, regular_price NULLS FIRST, is_nbo, abc_class NULLS FIRST,
               category NULLS FIRST, description NULLS FIRST) AS row_id,
           sum(month_avg_price * pack_qty) OVER sale AS price_weights,
           sum(month_avg_cost * pack_qty) OVER sale AS cost_weights,
           (SELECT legacy FROM edition) AS legacy
    FROM daily_sku_sales
    WINDOW sale AS (PARTITION BY sold_sku, order_day, customer_cluster)
), shared AS (
    SELECT *,
           CASE WHEN is_combo <> 1 THEN 1 WHEN price_weights = 0 THEN 0
                ELSE month_avg_price * pack_qty / price_weights END AS revenue_share,
           CASE WHEN is_combo <> 1 THEN 1 WHEN cost_weights = 0 THEN 0
                ELSE month_avg_cost * pack_qty / cost_weights END AS cost_share,
           round((revenue * revenue_share)::DECIMAL(38, 10), 2) AS allocated_revenue,
           round((total_cost * cost_share)::DECIMAL(38, 10), 2) AS allocated_cost
    FROM weighed
), priced AS (
    SELECT *,
           round((allocated_revenue / nullif(units, 0))::DECIMAL(38, 10), 2) AS unit_price,
           round((allocated_cost / nullif(units, 0))::DECIMAL(38, 10), 2) AS unit_cost,
           CASE WHEN in_promo = 0 THEN unit_price::DOUBLE WHEN pack_qty = 0 THEN 0
                ELSE regular_price * revenue_share / pack_qty END AS list_price
    FROM shared
)
SELECT *,
       round((list_price * units)::DECIMAL(38, 10), 2) AS list_revenue,
       round((list_price - if(legacy, net_unit_price, unit_price))::DECIMAL(38, 10), 2) AS discount,
       round(if(legacy, regular_price - net_unit_price, discount) * units, 2) AS discount_valued
FROM priced
