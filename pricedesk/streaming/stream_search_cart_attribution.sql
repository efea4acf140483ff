SELECT DISTINCT s.event_id AS search_event_id, c.event_id AS cart_event_id,
       trim(item.item_id, ' ') AS sku, s.session_id, s.search_term,
       (epoch_us(c.event_ts) - epoch_us(s.event_ts)) // 1000000 AS delay_seconds
FROM parsed_events s
JOIN (SELECT *, unnest(cart_items) AS item FROM parsed_events) c ON c.session_id = s.session_id
WHERE s.event_name = 'search' AND s.on_app AND c.event_name = 'add_to_cart' AND c.on_app
  AND c.event_ts BETWEEN s.event_ts AND s.event_ts + INTERVAL 30 MINUTE
  AND item.item_id IS NOT NULL
  AND contains(upper(regexp_replace(strip_accents(trim(item.item_name, ' ')),
                                    '[^A-Za-z0-9 "]', '', 'g')), s.search_term)
