SELECT * EXCLUDE (params), params ->> 'session_id' AS session_id,
       nullif(upper(regexp_replace(strip_accents(trim(params ->> 'search_term', ' ')),
                                   '[^A-Za-z0-9 "]', '', 'g')), '') AS search_term,
       platform IN ('IOS', 'ANDROID') AS on_app,
       event_date BETWEEN DATE '2022-03-31' AND DATE '2022-04-30' AS in_window
FROM (SELECT *, if(json_valid(event_params), event_params, NULL) AS params FROM app_events)
