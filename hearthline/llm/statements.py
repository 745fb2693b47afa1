"""Reference DuckDB query over a view named ``documents``. The tests compare the job's output against it."""

QUALITY_VERDICTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place,
           unnest(words) || ' ' || unnest(words[2:]) || ' ' || unnest(words[3:]) AS phrase
    FROM split
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
         range(3) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed
           AND 2 * n_dup_lines <= len(lines)
           AND 4 * n_symbols <= n_words
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 2 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars
           AND 2 * len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) <= word_chars AS kept
FROM split LEFT JOIN repeated USING (doc_id)
"""
