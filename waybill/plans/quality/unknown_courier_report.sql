SELECT courier_id, count(*) AS log_rows, count(DISTINCT delivery_id) AS deliveries, min(id) AS first_log_id,
       min(update_ts) AS first_seen_ts, courier_id IN (SELECT courier_id FROM ${parse_couriers}) AS is_staged
FROM ${logged_deliveries} ANTI JOIN dm_couriers USING (courier_id)
WHERE courier_id IS NOT NULL
GROUP BY courier_id
