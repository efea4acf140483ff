SELECT session_id, search_term, event_ts, facility_id FROM ordered_searches WHERE NOT refined
