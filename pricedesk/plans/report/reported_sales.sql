SELECT *, date_trunc('month', order_day)::DATE AS order_month,
       date_trunc('week', order_day)::DATE AS week_start
FROM allocated_sales
WHERE order_day >= DATE '2022-01-01'
