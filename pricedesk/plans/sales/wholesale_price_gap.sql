WITH sided AS (
    SELECT l.*, coalesce(starts_with(t.tier, 'mayorista'), false) AS wholesale
    FROM counted_lines l
    LEFT JOIN leader_tiers t ON t.leader_id = l.leader_id AND t.calendar_month = l.order_month
    WHERE quantity > 0 AND net_value > 0 AND item_pack_sku IS NULL
)
SELECT sku, order_month,
       sum(if(wholesale, quantity, 0)) AS wholesale_units,
       sum(if(wholesale, 0, quantity)) AS retail_units,
       round((sum(net_value) FILTER (wholesale) / nullif(wholesale_units, 0))::DECIMAL(38, 10), 2)
           AS wholesale_price,
       round((sum(net_value) FILTER (NOT wholesale) / nullif(retail_units, 0))::DECIMAL(38, 10), 2)
           AS retail_price,
       wholesale_price / nullif(retail_price, 0) AS price_ratio
FROM sided
GROUP BY sku, order_month
