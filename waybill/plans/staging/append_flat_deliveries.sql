SELECT * FROM flat_deliveries
UNION ALL
SELECT * EXCLUDE (page_id, record_no) FROM ${read_delivery_feed}
WHERE page_id IN (SELECT page_id FROM feed_pages WHERE to_ts IS NULL)
