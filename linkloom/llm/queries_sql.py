"""DuckDB reference implementations of the queries expressible in SQL, used to verify them in tests."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY text)
"""

WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
), boilerplate AS (
    SELECT content, true AS goes FROM lines WHERE content <> ''
    GROUP BY content HAVING count(DISTINCT source) >= 5
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(goes) AS removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate USING (content)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0)::INT AS n_lines,
    coalesce(removed_lines, 0)::INT AS removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

# The rule-based part of `url_verdicts`. The verdict is null when no rule matches.
URL_RULINGS = """
WITH rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# The text rendered by `chat_perspectives`, for single-part conversations without nulls or markers.
CHAT_RENDERINGS = """
SELECT conv_id, assistant,
    string_agg(
        '<|im_start|>'
        || CASE role WHEN 'system' THEN role WHEN assistant THEN 'assistant'
            ELSE 'user name=' || role END
        || chr(10) || text || '<|im_end|>' || chr(10),
        '' ORDER BY turn, role, text
    ) AS text
FROM conversations
JOIN (SELECT DISTINCT conv_id, role AS assistant FROM conversations) USING (conv_id)
WHERE assistant <> 'system'
GROUP BY conv_id, assistant
"""
