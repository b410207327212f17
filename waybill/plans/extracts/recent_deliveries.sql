SELECT *, strftime(order_ts, '%Y-%m-%d %H:%M:%S') AS order_time_text
FROM flat_deliveries
WHERE order_ts >= TIMESTAMP '2024-06-24'
