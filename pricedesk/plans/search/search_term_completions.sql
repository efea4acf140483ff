WITH outcomes AS (
    SELECT d.search_term AS typed_term, arg_min(k.search_term, k.position) AS final_term
    FROM ordered_searches d
    JOIN ordered_searches k ON k.session_id = d.session_id AND k.position > d.position
    WHERE d.refined AND NOT k.refined
    GROUP BY d.session_id, d.position, d.search_term
)
SELECT typed_term, final_term, count(*) AS search_count,
       count(*) / sum(count(*)) OVER (PARTITION BY typed_term) AS term_share,
       row_number() OVER (PARTITION BY typed_term ORDER BY count(*) DESC, final_term)::INT
           AS term_rank
FROM outcomes
WHERE typed_term <> final_term
GROUP BY typed_term, final_term
QUALIFY term_rank <= 3
