"""DuckDB SQL reference implementations of selected corpus jobs, written for clarity rather than scale."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_HAS_WORD = r"regexp_matches(line, '[^\x20\x09-\x0D]')"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _reachability_sql(ids: str) -> str:
    """Build a recursive CTE that pairs each `id` with every `other` reachable through `links`, including itself."""
    return f"""reach(id, other) AS (
        SELECT id, id FROM {ids} UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other)"""


MINHASH_NEAR_DEDUP = f"""
    WITH RECURSIVE sets AS MATERIALIZED (
        SELECT doc_id AS id, list_distinct([
            array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0
        ]) AS shingles
        FROM (
            SELECT doc_id, {_WORDS} AS words
            FROM (SELECT doc_id, translate(text, '{_UPPER}', '{_UPPER.lower()}') AS text FROM documents))),
    uses AS MATERIALIZED (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS other FROM uses a JOIN uses b USING (shingle) GROUP BY a.id, b.id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    {_reachability_sql("sets")}
    SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
    FROM sets JOIN (SELECT id, min(other) AS component_id FROM reach GROUP BY id) USING (id)"""

EMBEDDING_NEAR_DEDUP = f"""
    WITH RECURSIVE vectors AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
    usable AS MATERIALIZED (
        FROM vectors WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS other FROM usable a JOIN usable b ON len(a.v) = len(b.v)
        WHERE a.id <> b.id AND list_cosine_similarity(a.v, b.v) >= 0.9),
    {_reachability_sql("vectors")}
    SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = reach.id) AS n_links, min(other) AS component_id,
        id = min(other) AS kept
    FROM reach GROUP BY id"""

LINE_DEDUP = rf"""
    WITH lines AS MATERIALIZED (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')),
    ahead AS (
        SELECT doc_id, list(number) OVER three AS numbers,
            list(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')) OVER three AS trimmed
        FROM lines WHERE {_HAS_WORD}
        WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
    runs AS (
        SELECT doc_id, numbers[1] AS top, numbers[size] AS bottom, trimmed[1:size] AS run
        FROM ahead, (VALUES (1), (2), (3)) AS sizes(size) WHERE size <= len(trimmed)),
    later AS (
        FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, top) > 1
            AND (len(run) = 3 OR strlen(array_to_string(run, '')) >= 20 OR count(*) OVER (PARTITION BY run) >= 5)),
    judged AS (
        SELECT *, EXISTS (FROM later WHERE later.doc_id = lines.doc_id AND number BETWEEN top AND bottom) AS goes
        FROM lines)
    SELECT doc_id, coalesce(rest, left(text, 0)) AS text, coalesce(n_lines, 0) AS n_lines,
        coalesce(n_removed, 0) AS n_removed_lines
    FROM documents LEFT JOIN (
        SELECT doc_id, string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes) AS rest, count(*) AS n_lines,
            count(*) FILTER (goes) AS n_removed
        FROM judged GROUP BY doc_id) USING (doc_id)"""
