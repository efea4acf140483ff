WITH searches AS (
    SELECT session_id, platform, search_term, event_ts,
           if(geo_region = 'La Libertad', 6, 2) AS facility_id
    FROM parsed_events
    WHERE event_name = 'search' AND in_window AND on_app AND geo_country = 'Peru'
      AND geo_region IS NOT NULL AND session_id IS NOT NULL AND search_term IS NOT NULL
)
SELECT DISTINCT session_id, search_term, max(s.event_ts) AS event_ts,
       first(s.facility_id ORDER BY s.event_ts DESC, s.facility_id) AS facility_id
FROM searches s
GROUP BY session_id, platform, search_term
