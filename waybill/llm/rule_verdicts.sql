WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER later || ' ' || lead(word, 2) OVER later AS run
    FROM words
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
), repeated_runs AS (
    SELECT doc_id, place FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated_runs)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, line, len(regexp_extract_all(line, '[|›·•]| [>»/] ')) AS separators
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), judged AS (
    SELECT doc_id, line,
        separators >= 2 AND length(line) <= (separators + 1) * 25
        OR length(line) <= 200 AND regexp_matches(lower(line),
            'all rights reserved|click here|cookie policy|enable javascript|lorem ipsum|privacy policy|skip to content'
            || '|subscribe to our newsletter|terms of service|terms of use|uses? cookies')
        OR NOT regexp_matches(line, '[.!?…]["''”’»)\]]*([\x20\x09-\x0D]|$)|[。！？]|:[\x20\x09-\x0D]*$')
        OR 100 * len(regexp_extract_all(line, '[[:punct:]]')) > 20 * greatest(length(line), 20) AS fails
    FROM lines
), cleaned AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (fails) AS n_removed_lines,
        sum(length(line) + 1) FILTER (fails) AS removed
    FROM judged
    GROUP BY doc_id
), counted AS (
    SELECT doc_id, length(body) AS chars, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_removed_lines, 0) AS n_removed_lines,
        least(coalesce(removed, 0), length(body))::BIGINT AS removed_chars
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN cleaned USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 100 * removed_chars <= 50 * chars AS kept, n_removed_lines, removed_chars
FROM counted
