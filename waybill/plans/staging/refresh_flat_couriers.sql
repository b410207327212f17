WITH courier_pages AS (SELECT * FROM ${counted_pages} WHERE feed_name = 'couriers')
SELECT courier_id, courier_name
FROM ${read_courier_feed}
WHERE page_id IN (SELECT page_id FROM courier_pages WHERE end_run_ts = (SELECT max(end_run_ts) FROM courier_pages))
