"""Brute-force DuckDB reference SQL for the exact corpus queries. Assumes the input tables have unique ids."""

from riskloom.llm.queries import QUERY_SAMPLE_INTERVAL, URL_RULES
from riskloom.llm.words import WORD_PATTERN

REPEATED_PASSAGES_SQL = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), windows AS (
    SELECT *, if(count(*) OVER ahead = 20, string_agg(word, ' ') OVER ahead, NULL) AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
), spans AS (
    SELECT doc_id, min(place)::INT AS start, (max(place) + 1)::INT AS stop
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM covered WHERE removed)
    GROUP BY doc_id, run
), cuts AS (
    SELECT doc_id, sum(stop - start) AS n_removed, list(struct_pack(start, stop) ORDER BY start) AS spans
    FROM spans GROUP BY doc_id
), kept AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS kept FROM covered WHERE NOT removed GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0)::BIGINT AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256, coalesce(spans, []) AS removed_spans
FROM texts LEFT JOIN cuts USING (doc_id) LEFT JOIN kept USING (doc_id)
"""

SIMILAR_DOCUMENTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\pL\pM\pN]+') AS terms FROM documents
), postings AS (
    SELECT doc_id, length, term, count(*) AS uses
    FROM (SELECT doc_id, len(terms) / avg(len(terms)) OVER () AS length, unnest(terms) AS term FROM texts)
    GROUP BY ALL
), rarity AS (
    SELECT term, ln(1 + ((SELECT count(*) FROM texts) - count(*) + 0.5) / (count(*) + 0.5)) AS idf
    FROM postings GROUP BY term
), scores AS (
    SELECT query.doc_id AS query_id, doc.doc_id,
           round(sum(query.uses * idf * doc.uses * 2.2 / (doc.uses + 1.2 * (0.25 + 0.75 * doc.length))), 6) AS score
    FROM postings AS query JOIN postings AS doc USING (term) JOIN rarity USING (term)
    WHERE query.doc_id % {QUERY_SAMPLE_INTERVAL} = 0
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

BOILERPLATE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
), judged AS (
    SELECT *, trimmed <> '' AND count(DISTINCT [source]) OVER (PARTITION BY trimmed) >= 10 AS removed FROM lines
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS text,
           count(*) AS n_lines, count_if(removed) AS n_removed_lines
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_lines, 0)::INT AS n_lines,
       coalesce(n_removed_lines, 0)::INT AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
