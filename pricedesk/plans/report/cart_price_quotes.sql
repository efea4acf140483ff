WITH deliveries AS (
    SELECT event_id, count(*) AS copies FROM app_events GROUP BY ALL
), lines_once AS (
    SELECT event_id, session_id, event_ts, sku, quantity, count(*) // any_value(copies) AS times
    FROM cart_add_lines JOIN deliveries USING (event_id)
    WHERE session_id IS NOT NULL AND sku IS NOT NULL AND quantity > 0
    GROUP BY ALL
), items AS (
    SELECT session_id, event_ts::DATE AS cart_day, sku, sum(quantity * times) AS quantity
    FROM lines_once
    GROUP BY ALL
), prices AS (
    SELECT sku, order_day, min(unit_price) AS own, min(a_current_price) AS a,
           min(b_current_price) AS b
    FROM price_comparison_report
    WHERE customer_cluster = 'No Mayorista' AND is_pack = 0 AND units > 0 AND unit_price > 0
    GROUP BY ALL
), quoted AS (
    SELECT i.*, own, a, b
    FROM items i LEFT JOIN prices p ON p.sku = i.sku AND order_day BETWEEN cart_day - 7 AND cart_day
    QUALIFY row_number() OVER (PARTITION BY session_id, cart_day, i.sku ORDER BY order_day DESC) = 1
)
SELECT session_id, cart_day, count(*) AS item_count, count(own) AS quoted_items,
       count(a) AS a_items, count(b) AS b_items, sum(quantity * own) AS own_value,
       sum(quantity * (own - a)) AS a_gap, sum(quantity * (own - b)) AS b_gap
FROM quoted
GROUP BY ALL
