WITH events AS (
    SELECT * FROM parsed_events WHERE session_id IS NOT NULL
), starts AS (
    SELECT session_id, event_ts::DATE AS session_day, if(on_app, 'APP', platform) AS platform
    FROM events
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_ts, event_id) = 1
), searched AS (
    SELECT session_id, min(event_ts) AS since FROM events WHERE event_name = 'search' GROUP BY ALL
), carted AS (
    SELECT session_id, min(event_ts) AS since FROM events JOIN searched s USING (session_id)
    WHERE event_name = 'add_to_cart' AND event_ts > s.since GROUP BY ALL
), checked_out AS (
    SELECT session_id, min(event_ts) AS since FROM events JOIN carted c USING (session_id)
    WHERE event_name = 'begin_checkout' AND event_ts > c.since GROUP BY ALL
)
SELECT session_day, platform, count(*) AS session_count, count(s.since) AS searched,
       count(c.since) AS carted, count(o.since) AS checked_out
FROM starts
LEFT JOIN searched s USING (session_id)
LEFT JOIN carted c USING (session_id)
LEFT JOIN checked_out o USING (session_id)
GROUP BY ALL
