"""DuckDB SQL equivalents of `queries`, limited to the columns that plain SQL can compute."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"

CHAT_PERSPECTIVES = r"""
WITH messages AS (
    SELECT *, row_number() OVER (
        PARTITION BY conv_id ORDER BY turn NULLS FIRST, role NULLS FIRST, text
    ) - 1 AS position
    FROM (SELECT DISTINCT conv_id, turn, role, coalesce(text, '') AS text FROM conversations)
),
participants AS (
    SELECT DISTINCT conv_id, role AS perspective FROM conversations WHERE role <> 'system'
),
marked_up AS (
    SELECT messages.conv_id, perspective, position, position // 512 AS part,
        role = perspective AS is_own, text || '<|im_end|>' AS body,
        '<|im_start|>' || CASE
            WHEN role = 'system' THEN 'system' WHEN is_own THEN 'assistant'
            ELSE 'user name=' || regexp_replace(coalesce(role, 'unknown'), '[\s<>|]', '_', 'g')
        END || chr(10) || body || chr(10) AS message
    FROM messages
    LEFT JOIN participants ON messages.conv_id IS NOT DISTINCT FROM participants.conv_id
),
placed AS (
    SELECT *, sum(length(message)) OVER (
        PARTITION BY conv_id, perspective, part ORDER BY position
    )::BIGINT - 1 AS stop
    FROM marked_up
)
SELECT conv_id, perspective, part, count(*) AS n_messages,
    string_agg(message, '' ORDER BY position) AS text,
    coalesce(
        list({'start': stop - length(body), 'stop': stop} ORDER BY position) FILTER (is_own), []
    ) AS loss_spans,
    coalesce(sum(length(body)) FILTER (is_own), 0)::BIGINT AS n_loss_chars
FROM placed GROUP BY conv_id, perspective, part
"""

EXACT_DUPLICATES = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = min(doc_id) OVER equal AS kept, sha256(normalised) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised
    FROM documents
)
WINDOW equal AS (PARTITION BY normalised)
"""

_REACHABLE_CTE = """
reachable(id, other) AS (
    SELECT id, other FROM links
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON reachable.other = links.id
)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 1], ' ') FOR i IN range(1, greatest(len(words), 2))]
    ) AS shingle
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents) WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS id, two.doc_id AS other FROM sized one JOIN sized two USING (shingle)
    GROUP BY id, other, one.size, two.size
    HAVING 100 * count(*) >= 80 * (one.size + two.size - count(*))
),
{_REACHABLE_CTE}
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = documents.doc_id) AS n_shingles,
    coalesce(smallest, doc_id) AS component_id, doc_id = component_id AS kept
FROM documents
LEFT JOIN (SELECT id, min(other) AS smallest FROM reachable GROUP BY id) ON id = doc_id
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector, len(embedding) AS n_dims FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS (
    SELECT one.vec_id AS id, two.vec_id AS other
    FROM usable one JOIN usable two USING (label, n_dims)
    WHERE id <> other AND list_cosine_similarity(one.vector, two.vector) >= 0.93
),
{_REACHABLE_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE id = vec_id) AS n_links,
    least(smallest, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings
LEFT JOIN (SELECT id, min(other) AS smallest FROM reachable GROUP BY id) ON id = vec_id
"""

LICENSE_PHRASES = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, place, CASE
        WHEN [word, lead(word) OVER w] = ['cc', 'by'] THEN 'cc-by'
        WHEN list(word) OVER w = ['general', 'public', 'license'] THEN 'gpl'
        WHEN list(word) OVER w = ['all', 'rights', 'reserved'] THEN 'reserved'
    END AS label
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id, n_words
"""
