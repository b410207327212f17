WITH responses AS (SELECT * EXCLUDE (body, elements) FROM ${counted_pages})
SELECT feed_name, fetch_id, from_ts, to_ts,
       coalesce(max(page_offset + records) OVER earlier_pages, 0) AS start_offset, page_offset AS stop_offset
FROM responses
WHERE is_counted AND coalesce(page_offset <= end_offset, true)
WINDOW earlier_pages AS (PARTITION BY feed_name, fetch_id ORDER BY page_offset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY start_offset < stop_offset
UNION ALL
SELECT feed_name, fetch_id, min(from_ts), max(to_ts), coalesce(max(page_offset + records) FILTER (is_counted), 0), NULL
FROM responses
WHERE end_offset IS NULL
GROUP BY feed_name, fetch_id
