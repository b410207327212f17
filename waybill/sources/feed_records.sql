-- The records of all complete fetches, parsed in doc, and as written in object_value (for up to four levels).
WITH pattern AS (SELECT $$\{(?:[^{}"]|"(?:[^"\\]|\\.)*"$$ AS opening)
SELECT feed_name, fetch_id, page_offset, page_id, run_ts, to_ts, end_run_ts,
       generate_subscripts(elements, 1)::INTEGER AS record_no, unnest(elements) AS doc,
       unnest(regexp_extract_all(body, repeat(opening || '|', 3) || opening || repeat(')*\}', 4))) AS object_value
FROM ${counted_pages}, pattern
WHERE is_counted AND page_offset < end_offset
