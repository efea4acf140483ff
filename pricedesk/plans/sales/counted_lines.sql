SELECT *, created_at::DATE AS order_day, date_trunc('month', created_at)::DATE AS order_month,
       CASE WHEN regexp_matches(coupon, '^(POC-)?(MAY|FAV)-') THEN net_value
            ELSE gross_value END AS revenue
FROM order_lines
WHERE country = 'PE' AND (facility = 'LIMA' OR facility IS NULL)
  AND order_status <> 'CANCEL' AND created_at >= DATE '2021-11-01'
