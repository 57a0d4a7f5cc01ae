"""DuckDB reference queries for the jobs in ``searches``."""


def _common_prefix_length(left: str, right: str) -> str:
    return f"len(list_filter(range(1, least(len({left}), len({right})) + 1), lambda n: {left}[:n] = {right}[:n]))"


REWRITES = rf"""
WITH words AS (
    SELECT regexp_extract_all(lower(typed_phrase), '[^\s\v\pZ]+') AS a,
           regexp_extract_all(lower(retyped_phrase), '[^\s\v\pZ]+') AS b
    FROM site_searches
), rests AS (
    SELECT list_reverse(a[n + 1:]) AS a, list_reverse(b[n + 1:]) AS b
    FROM (SELECT *, {_common_prefix_length("a", "b")} AS n FROM words)
), changes AS (
    SELECT array_to_string(list_reverse(a[n + 1:]), ' ') AS typed,
           array_to_string(list_reverse(b[n + 1:]), ' ') AS retyped
    FROM (SELECT *, {_common_prefix_length("a", "b")} AS n FROM rests)
)
SELECT typed, retyped, count(*) AS n_searches, count(*) / sum(count(*)) OVER (PARTITION BY typed) AS share
FROM changes
WHERE typed <> '' AND retyped <> ''
GROUP BY typed, retyped
QUALIFY n_searches >= 3 AND share > 0.5
"""

KEYWORD_TAGS = r"""
WITH pairs AS (
    SELECT unnest(list_distinct(list_transform(words, lambda word, i: word || ' ' || words[i + 1]))) AS keyword
    FROM (SELECT regexp_extract_all(lower(retyped_phrase), '[a-zа-яё0-9]+') AS words FROM site_searches)
), keywords AS (
    SELECT keyword, row_number() OVER (ORDER BY count(*) DESC, keyword) AS keyword_rank
    FROM pairs GROUP BY keyword QUALIFY keyword_rank <= 1000
), phrases AS (
    SELECT DISTINCT typed_phrase, regexp_replace(lower(typed_phrase), '\pZ', '', 'g') AS unspaced FROM site_searches
), candidates AS MATERIALIZED (
    SELECT typed_phrase, keyword_rank, keyword
    FROM phrases JOIN keywords ON contains(unspaced, replace(keyword, ' ', ''))
), hits AS (
    SELECT *, regexp_extract(typed_phrase, '(?i)' || replace(keyword, ' ', '\pZ*')) AS tag
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY typed_phrase ORDER BY tag = '', keyword_rank) = 1 AND tag <> ''
)
SELECT search_id, typed_phrase, keyword_rank, tag, keyword FROM site_searches LEFT JOIN hits USING (typed_phrase)
"""
