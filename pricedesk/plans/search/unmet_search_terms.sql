WITH unmet AS (
    SELECT search_term, count(*) AS unmet_count, count(DISTINCT session_id) AS unmet_sessions
    FROM final_app_searches
    ANTI JOIN search_cart_matches USING (session_id, search_term, event_ts, facility_id)
    GROUP BY search_term
    HAVING count(*) >= 3
)
SELECT search_term, search_count, unmet_count, unmet_sessions,
       unmet_count / search_count AS unmet_rate,
       (SELECT count(DISTINCT sku) FROM catalog_names WHERE contains(product, u.search_term))
           AS catalog_skus
FROM unmet u
JOIN (SELECT search_term, count(*) AS search_count FROM final_app_searches GROUP BY ALL)
USING (search_term)
