WITH searches AS (
    SELECT DISTINCT event_id, event_ts, search_term,
           time_bucket(INTERVAL 3 HOUR, event_ts) - to_hours(unnest([0, 3])) AS period_start
    FROM parsed_events
    WHERE event_name = 'search' AND on_app AND search_term IS NOT NULL
)
SELECT period_start, search_term, period_start + INTERVAL 6 HOUR AS period_end,
       count(*) AS search_count, max(event_ts) AS last_search_ts
FROM searches
GROUP BY ALL
HAVING count(*) >= 2
