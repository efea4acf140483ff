SELECT event_id, session_id, if(on_app, 'APP', platform) AS platform, event_ts,
       trim(item.item_id, ' ') AS sku, upper(trim(item.item_name, ' ')) AS item_name,
       CASE WHEN regexp_full_match(item.quantity, ' *-?[0-9]{1,15}(\.[0-9]{1,3})? *')
            THEN TRY_CAST(item.quantity AS DECIMAL(18, 3)) END AS quantity
FROM (SELECT *, unnest(cart_items) AS item FROM parsed_events)
WHERE event_name = 'add_to_cart' AND in_window AND platform <> 'WEB'
