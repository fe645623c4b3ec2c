"""DuckDB reference SQL for the corpus queries whose results are exactly defined."""

_COMPONENTS = """
reach(node, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT links.a, reach.other FROM links JOIN reach ON links.b = reach.node
),
components AS (SELECT node, min(other) AS component_id FROM reach GROUP BY node)
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) - 1 AS number, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
bare AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines),
windows AS (
    SELECT doc_id, number, count(*) OVER (PARTITION BY doc_id) AS n_filled,
        [number, lead(number, 1) OVER down, lead(number, 2) OVER down] AS numbers,
        [bare, lead(bare, 1) OVER down, lead(bare, 2) OVER down] AS ahead
    FROM bare WHERE bare <> ''
    WINDOW down AS (PARTITION BY doc_id ORDER BY number)
),
runs AS (
    SELECT doc_id, number, numbers[size] AS last_number, ahead[1:size] AS run, size, n_filled
    FROM windows, (VALUES (1), (2), (3)) AS sizes(size)
),
later AS (
    SELECT * FROM runs WHERE last_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1
),
removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(number, last_number)) AS number, true AS gone
    FROM later
    WHERE size IN (3, n_filled)
        OR len(regexp_extract_all(array_to_string(run, ' '), '[^\x20\x09-\x0D]+')) > 50
),
edited AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text,
        count(*) AS n_lines,
        count(gone) AS n_removed,
        list(number ORDER BY number) FILTER (gone) AS removed_lines
    FROM lines LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, edited.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
    coalesce(removed_lines, []) AS removed_lines
FROM documents LEFT JOIN edited USING (doc_id)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
),
links AS (
    SELECT l.id AS a, r.id AS b
    FROM usable l JOIN usable r ON len(l.v) = len(r.v) AND l.id <> r.id
    WHERE list_cosine_similarity(l.v, r.v) >= 0.9
),
{_COMPONENTS}
SELECT node AS vec_id, (SELECT count(*) FROM links WHERE a = node) AS n_links, component_id,
    node = component_id AS kept
FROM components
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
words AS (
    SELECT id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM nodes
),
shingles AS (
    SELECT DISTINCT id, string_agg(word, ' ') OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS shingle
    FROM words
    QUALIFY place <= greatest(n - 3, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS (
    SELECT l.id AS a, r.id AS b
    FROM sized l JOIN sized r USING (shingle)
    GROUP BY l.id, r.id, l.size, r.size
    HAVING 100 * count(*) >= 80 * (l.size + r.size - count(*))
),
{_COMPONENTS}
SELECT node AS doc_id, (SELECT count(*) FROM shingles WHERE id = node) AS n_shingles, component_id,
    node = component_id AS kept
FROM components
"""
