-- Each language's firmest phrases, from a plain count of all runs of up to four words.
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(string_split_regex(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), counts AS MATERIALIZED (
    SELECT lang, size, phrase, count(*) AS f
    FROM (SELECT lang, size, unnest(list_transform(range(1, len(words) - size + 2),
                     lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
          FROM pieces, range(1, 5) AS sizes(size))
    GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT lang, size, phrase, string_split(phrase, ' ') AS words, f AS a
    FROM counts WHERE size > 1 AND f >= 30
), held AS (
    SELECT lang, array_to_string(words[first:last], ' ') AS phrase, max(a) AS longer
    FROM candidates, range(1, 5) AS firsts(first), range(1, 5) AS lasts(last)
    WHERE first < last AND last <= size AND last - first + 1 < size
    GROUP BY ALL
), cuts AS (
    SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS head,
           array_to_string(words[k + 1:], ' ') AS tail
    FROM candidates LEFT JOIN held USING (lang, phrase), range(1, 4) AS places(k)
    WHERE k < size AND 100 * coalesce(longer, 0) < 80 * a
), scored AS (
    SELECT c.lang, c.phrase, a, heads.f AS l, tails.f AS r,
           (2000000::HUGEINT * a // (heads.f + tails.f))::BIGINT AS score
    FROM cuts c
    JOIN counts heads ON heads.lang = c.lang AND heads.phrase = head
    JOIN counts tails ON tails.lang = c.lang AND tails.phrase = tail
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
