WITH events_once AS (
    SELECT DISTINCT ON (event_id) *,
           CASE WHEN json_valid(event_params) THEN json_type(event_params) END = 'OBJECT' AS whole
    FROM parsed_events
), members AS (
    SELECT event_id, 'params' AS origin, part.key AS member,
           CASE WHEN part.type = 'VARCHAR' THEN 'string'
                WHEN part.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(part.type) END AS value_type
    FROM events_once, json_each(if(whole, event_params, '{}')) part
    UNION ALL
    SELECT event_id, 'params', NULL, if(event_params IS NULL, 'missing', 'invalid')
    FROM events_once
    WHERE whole IS NOT TRUE
    UNION ALL
    SELECT event_id, 'items', unnest(['item_id', 'item_name', 'quantity']),
           if(unnest([item.item_id, item.item_name, item.quantity]) IS NULL, 'null', 'string')
    FROM (SELECT event_id, unnest(cart_items) AS item FROM events_once)
)
SELECT event_name, origin, member, value_type, count(*) AS occurrences,
       count(DISTINCT session_id) AS session_count, min(event_date) AS first_day,
       max(event_date) AS last_day
FROM members JOIN events_once USING (event_id)
GROUP BY ALL
