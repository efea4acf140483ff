SELECT event_date,
       CASE WHEN session_id IS NULL THEN 'no_session'
            WHEN event_name = 'search' AND search_term IS NULL THEN 'no_term'
            WHEN event_name = 'add_to_cart' AND coalesce(len(cart_items), 0) = 0 THEN 'no_items'
            WHEN event_name = 'search' THEN 'search'
            WHEN event_name = 'add_to_cart' THEN 'cart'
            ELSE 'other' END AS route,
       count(*) AS event_count, coalesce(sum(len(cart_items)), 0)::BIGINT AS item_count
FROM (SELECT DISTINCT * FROM parsed_events)
GROUP BY ALL
