WITH active AS (
    SELECT l.leader_id, l.order_month, sum(l.net_value) AS net_value,
           if(starts_with(t.tier, 'mayorista'), 'Mayorista', 'No Mayorista') AS customer_cluster
    FROM counted_lines l
    LEFT JOIN leader_tiers t ON t.leader_id = l.leader_id AND t.calendar_month = l.order_month
    WHERE l.leader_id IS NOT NULL
    GROUP BY ALL
)
SELECT a.order_month, coalesce(b.customer_cluster, 'inactive') AS from_cluster,
       a.customer_cluster AS to_cluster, count(*) AS leader_count,
       coalesce(sum(a.net_value), 0) AS net_revenue
FROM active a
LEFT JOIN active b ON b.leader_id = a.leader_id AND b.order_month = a.order_month - INTERVAL 1 MONTH
GROUP BY ALL
