WITH payloads AS (SELECT * FROM ${feed_records} WHERE feed_name = 'deliveries')
SELECT page_id, record_no, order_id, order_ts, delivery_id, courier_id, address, delivery_ts,
       rate_as_sent AS rate, order_sum, tip_sum
FROM ${delivery_fields}
