-- Every document with the lowest id it reaches through links of Jaccard similarity 0.75 or more.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingled AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, CASE WHEN len(words) = 0 THEN 1 ELSE greatest(len(words) - 3, 2) END),
        lambda first: array_to_string(words[first:first + 4], ' '))) AS shingles
    FROM worded
), held AS (
    SELECT DISTINCT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
), linked AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM held AS one JOIN held AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS partner FROM documents
    UNION
    SELECT reached.doc_id, linked.partner FROM reached JOIN linked ON reached.partner = linked.doc_id
), lowest AS (
    SELECT doc_id, min(partner) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM shingled JOIN lowest USING (doc_id)
