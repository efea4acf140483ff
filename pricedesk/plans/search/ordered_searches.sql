SELECT *, row_number() OVER session AS position,
       coalesce(contains(search_term, lead(search_term) OVER session)
                OR contains(lead(search_term) OVER session, search_term), false) AS refined
FROM latest_app_searches
WINDOW session AS (PARTITION BY session_id ORDER BY event_ts, search_term, facility_id)
