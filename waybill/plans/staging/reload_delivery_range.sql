SELECT * FROM flat_deliveries
WHERE order_ts IS NULL OR order_ts::DATE NOT BETWEEN DATE '2024-06-03' AND DATE '2024-06-16'
   OR NOT EXISTS (FROM ${counted_pages} WHERE feed_name = 'deliveries' AND to_ts IS NOT NULL AND end_offset IS NOT NULL)
UNION ALL
SELECT * EXCLUDE (page_id, record_no) FROM ${read_delivery_feed}
WHERE order_ts::DATE BETWEEN DATE '2024-06-03' AND DATE '2024-06-16'
  AND page_id IN (SELECT page_id FROM feed_pages WHERE to_ts IS NOT NULL)
