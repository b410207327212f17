SELECT time_bucket(INTERVAL 15 MINUTE, update_ts) AS window_start, count(*) AS log_rows,
       count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(*) FILTER (is_valid AND order_ts + INTERVAL 168 HOUR < update_ts) AS stale_rows, max(id) AS max_id
FROM ${logged_deliveries}
GROUP BY window_start
