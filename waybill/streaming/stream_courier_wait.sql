WITH arrivals AS (SELECT courier_id, min(update_ts) AS courier_seen_ts FROM ${parse_couriers} GROUP BY courier_id)
SELECT id, delivery_id, courier_id, update_ts, courier_seen_ts,
       if(courier_seen_ts < update_ts, 0, (epoch_us(courier_seen_ts) - epoch_us(update_ts)) // 1000000) AS wait_seconds
FROM ${parse_deliveries} LEFT JOIN arrivals USING (courier_id)
WHERE courier_id NOT IN (SELECT courier_id FROM dm_couriers)
