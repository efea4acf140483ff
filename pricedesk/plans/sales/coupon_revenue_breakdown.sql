SELECT order_month,
       coalesce(nullif(regexp_extract(coupon, '^(POC-)?(MAY|FAV)-'), ''),
                if(coupon <> '', 'other', 'none')) AS coupon_family,
       count(*) AS line_count,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT leader_id) AS leader_count,
       sum(gross_value) AS gross_revenue,
       sum(net_value) AS net_revenue,
       sum(gross_value) - sum(net_value) AS coupon_spend,
       sum(revenue) AS reported_revenue
FROM counted_lines
WHERE gross_value IS NOT NULL AND net_value IS NOT NULL
GROUP BY ALL
