WITH responses AS (SELECT * EXCLUDE (body, elements) FROM ${counted_pages})
SELECT p.feed_name, p.fetch_id, count(*) AS responses,
       count(*) FILTER (p.records IS NULL) AS failed_responses,
       count(*) FILTER (p.records IS NOT NULL AND NOT p.is_counted) AS repeated_pages,
       max(p.end_offset) IS NOT NULL AS is_complete,
       coalesce(sum(p.records) FILTER (p.is_counted AND p.page_offset < p.end_offset), 0)::BIGINT AS record_count,
       count(*) FILTER (p.is_counted AND p.records > 0 AND n.page_id IS NULL) AS missing_pages
FROM responses p
LEFT JOIN (FROM responses WHERE is_counted) n
       ON n.feed_name = p.feed_name AND n.fetch_id = p.fetch_id AND n.page_offset = p.page_offset + p.records
GROUP BY p.feed_name, p.fetch_id
