"""DuckDB SQL reference implementations used in tests to verify the results of :mod:`impactband.llm.queries`."""

QUALITY_VERDICTS = r"""
WITH docs AS (SELECT doc_id, source, coalesce(text, '') AS text FROM documents),
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, source, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT DISTINCT source, text FROM docs)
),
windows AS (
    SELECT number, unnest(range(1, len(words) - 6)) AS first_word,
        unnest(list_transform(range(1, len(words) - 6), lambda i: array_to_string(words[i:i + 7], ' '))) AS content
    FROM texts
),
repeats AS (
    SELECT number, count(DISTINCT word) AS n_repeat_words
    FROM (
        SELECT number, unnest(range(first_word, first_word + 8)) AS word
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY number, content) > 1)
    )
    GROUP BY number
),
lines AS (
    SELECT number, source, line, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
        lower(regexp_replace(array_to_string(words, ' '), '[0-9]+', '0', 'g')) AS plain
    FROM (SELECT number, source, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE len(words) > 0
),
judged AS (
    SELECT *, count(DISTINCT number) OVER (PARTITION BY source, plain)
        > greatest(10, least(1000, 0.01 * count(DISTINCT number) OVER (PARTITION BY source))) AS removed
    FROM lines
),
line_counts AS (
    SELECT number, count(*) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (removed) AS n_lines_removed,
        sum(len(words)) FILTER (removed) AS n_words_removed
    FROM judged
    GROUP BY number
),
counted AS (
    SELECT source, text, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_lines_removed, 0) AS n_lines_removed, coalesce(n_words_removed, 0)::BIGINT AS n_words_removed
    FROM texts LEFT JOIN repeats USING (number) LEFT JOIN line_counts USING (number)
),
verdicts AS (
    SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        n_words_removed > 0 AND n_words - n_words_removed < greatest(20, 0.3 * n_words) AS depleted
    FROM counted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND NOT depleted AS kept, n_lines_removed, n_words_removed, depleted
FROM docs JOIN verdicts ON docs.text = verdicts.text AND docs.source IS NOT DISTINCT FROM verdicts.source
"""

# Every ten hex digits of the digest encode to eight base32 characters.
WARC_ROUND_TRIP = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS digest FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda i: substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
        1 + ((('0x' || substr(digest, 1 + 10 * (i // 8), 10))::BIGINT >> (35 - 5 * (i % 8))) & 31), 1)), '')
        AS payload_digest,
    CASE WHEN row_number() OVER copies = 1 THEN 'response' ELSE 'revisit' END AS record_type,
    CASE WHEN row_number() OVER copies > 1 THEN first_value(page_id) OVER copies END AS refers_to
FROM payloads
WINDOW copies AS (PARTITION BY payload ORDER BY page_id DESC NULLS LAST)
"""
