-- The elements of each well-formed block in document order, with their depth and decoded text.
WITH plain AS (
    -- Comments and instructions are removed, and CDATA becomes escaped text.
    SELECT accession, string_split(array_to_string(list_transform(
               regexp_extract_all(block, '(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>|<?[^<]*'),
               lambda piece: CASE
                   WHEN starts_with(piece, '<![CDATA[') AND ends_with(piece, ']]>')
                       THEN replace(replace(replace(
                           piece[10:-4], '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
                   WHEN piece LIKE '<!--%-->' OR piece LIKE '<?%?>' THEN ''
                   ELSE piece END), ''), '<')[2:] AS tokens
    FROM xml_blocks
), tokens AS (
    SELECT accession, place, token, regexp_extract(token, '^/?([^\s/>]+)', 1) AS tag,
           substr(token, instr(token, '>') + 1) AS text,
           CASE WHEN token[1] = '/' THEN -1 WHEN regexp_matches(token, '^[^>]*/>') THEN 0 ELSE 1 END
               AS step
    FROM (SELECT accession, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
          FROM plain)
), nested AS (
    SELECT *, sum(step) OVER (PARTITION BY accession ORDER BY place) + (step < 1)::INTEGER AS depth
    FROM tokens
), checked AS (
    SELECT *,
           regexp_matches(token, '^/?[\pL_][^\s/>]*(\s+[^\s=]+\s*=\s*("[^"]*"|''[^'']*''))*\s*/?>')
           AND regexp_full_match(text, '([^&]|&(amp|lt|gt|quot|apos|#\d+|#x[0-9a-fA-F]+);)*')
           AND NOT contains(text, ']]>')
           AND (step < 1 OR lead(tag, 1, '') OVER siblings = tag)
           AND (depth > 1 OR place = 1 OR (depth = 1 AND step = -1)) AS is_sound
    FROM nested
    WINDOW siblings AS (PARTITION BY accession, depth ORDER BY place)
)
SELECT accession, place, depth, tag,
       nullif(trim(array_to_string(list_transform(
           regexp_extract_all(if(step = 1, text, ''), '&[^;]*;|[^&]+'),
           lambda piece: CASE
               WHEN piece LIKE '&#%' THEN chr(('0' || piece[3:-2])::INTEGER)
               WHEN piece LIKE '&%' THEN MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>',
                                              '&quot;': '"', '&apos;': ''''}[piece]
               ELSE replace(piece, E'\r\n', E'\n') END), ''), E' \t\r\n'), '') AS value
FROM checked
WHERE step >= 0 AND accession NOT IN (SELECT accession FROM checked WHERE NOT is_sound)
