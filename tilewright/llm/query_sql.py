"""Brute-force DuckDB reference SQL for some of the queries, run against the same tables."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_NORMALIZED_WORDS_SQL = rf"regexp_extract_all(coalesce({_LOWERCASE_SQL}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

REPEATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL.format(text="text")} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS first, unnest([
        array_to_string(words[i : i + 12], ' ') FOR i IN range(1, len(words) - 11)
    ]) AS phrase
    FROM split
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(first, first + 13)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))
),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (
    SELECT item_id, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark
),
split AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
wanted AS (
    SELECT item_id, unnest([
        array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
    ]) AS phrase
    FROM items WHERE size > 0
),
windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS first, unnest([
        array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
    ]) AS phrase
    FROM split, (SELECT DISTINCT size FROM items WHERE size > 0)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n, list_sort(list_distinct(list(item_id::TEXT))) AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(first, first + size)) AS place
        FROM windows JOIN wanted USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM (SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_SQL)} AS words FROM documents)
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(origin) AS component_id,
    doc_id = min(origin) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
"""
