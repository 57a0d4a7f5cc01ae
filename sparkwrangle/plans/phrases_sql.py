"""DuckDB SQL equivalents of the jobs in ``phrases``, for regexes that behave identically in Java and RE2."""

TAGGED_PHRASES = """
WITH hits AS (
    SELECT search_phrase, rule_id, try(regexp_extract(search_phrase, regex)) AS tag
    FROM (SELECT DISTINCT search_phrase FROM site_visits)
    JOIN tag_rules ON rule_set = 'phrase' AND try(regexp_matches(search_phrase, regex))
    QUALIFY row_number() OVER (PARTITION BY search_phrase ORDER BY priority, rule_id) = 1
)
SELECT visit_id, search_phrase, rule_id, tag FROM site_visits LEFT JOIN hits USING (search_phrase)
"""

RULE_COVERAGE = """
WITH texts AS (
    SELECT 'campaign' AS rule_set, campaign AS text, count(*) AS n FROM ad_stats GROUP BY ALL
    UNION ALL SELECT 'phrase', search_phrase, count(*) FROM site_visits GROUP BY ALL
), hits AS (
    SELECT rule_id, n, first_value(rule_id) OVER (PARTITION BY t.rule_set, text ORDER BY priority, rule_id) AS winner
    FROM texts t JOIN tag_rules r ON t.rule_set = r.rule_set AND try(regexp_matches(text, regex))
), duels AS (
    SELECT rule_id, winner, sum(n) AS n FROM hits GROUP BY ALL
)
SELECT rule_id, rule_set, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_matched,
       CAST(coalesce(sum(n) FILTER (winner = rule_id), 0) AS BIGINT) AS n_won,
       first(winner ORDER BY n DESC, winner) FILTER (winner <> rule_id) AS shadowed_by
FROM tag_rules LEFT JOIN duels USING (rule_id)
GROUP BY ALL
"""

FREQUENT_UNTAGGED_PHRASES = f"""
SELECT search_phrase, count(*) AS n_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS n_untagged
FROM ({TAGGED_PHRASES})
WHERE search_phrase <> '' AND rule_id IS NULL
GROUP BY search_phrase
QUALIFY n_rows * 200 >= n_untagged
"""
