WITH nearest AS (
    SELECT r.row_id, r.list_price, r.units,
           coalesce(arg_max(o.unit_price, o.row_id) FILTER (o.row_id < r.row_id)::DOUBLE,
                    arg_min(o.unit_price, o.row_id) FILTER (o.row_id > r.row_id)::DOUBLE,
                    r.list_price) AS base
    FROM allocated_sales r
    LEFT JOIN (SELECT * FROM allocated_sales WHERE in_promo = 0 AND unit_price IS NOT NULL) o
           ON o.sku = r.sku AND o.customer_cluster = r.customer_cluster
    GROUP BY r.row_id, r.list_price, r.units
)
SELECT row_id, if(base > list_price, list_price, base) AS simulated_list_price,
       base * units AS simulated_list_revenue
FROM nearest
