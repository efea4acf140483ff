WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)),
totals AS (SELECT lang, sum(len(words)) AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, words[start:start + size - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM pieces), range(1, 6) sizes(size)
    WHERE start + size - 1 <= len(words)
    GROUP BY ALL
    HAVING count(*) >= 100),
inner_parts AS (
    SELECT lang, words[start:stop] AS words, f
    FROM frequent, range(1, 6) starts(start), range(1, 6) stops(stop)
    WHERE stop <= len(words) AND stop - start + 1 BETWEEN 2 AND len(words) - 1),
scored AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.f AS a, head.f AS l,
        tail.f AS r, n::BIGINT AS n, (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) whole
    JOIN frequent head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN frequent tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    JOIN totals ON totals.lang = whole.lang
    WHERE NOT EXISTS (
        SELECT 1 FROM inner_parts part
        WHERE part.lang = whole.lang AND part.words = whole.words AND part.f >= whole.f)
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
