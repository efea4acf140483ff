WITH marked AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY session_id ORDER BY event_ts) AS silence
    FROM (SELECT DISTINCT event_id, event_ts, event_name, session_id FROM parsed_events)
    WHERE session_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (silence > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY session_id ORDER BY event_ts) AS visit
    FROM marked
)
SELECT session_id, min(event_ts) AS visit_start, max(event_ts) AS visit_end,
       count(*) AS event_count, count(*) FILTER (event_name = 'search') AS search_count,
       count(*) FILTER (event_name = 'add_to_cart') AS cart_count
FROM numbered
GROUP BY session_id, visit
