-- Every vector with its links of cosine 0.98 or more under its label, and the lowest id they reach.
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
      AND len(list_filter(embedding, lambda value: value <> 0)) > 0
), linked AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable AS one JOIN usable AS other USING (label)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS partner FROM embeddings
    UNION
    SELECT reached.vec_id, linked.partner FROM reached JOIN linked ON reached.partner = linked.vec_id
)
SELECT vec_id, (SELECT count(*) FROM linked WHERE linked.vec_id = reached.vec_id) AS n_links,
       min(partner) AS component_id, vec_id = min(partner) AS kept
FROM reached
GROUP BY vec_id
