SELECT id, update_ts, delivery_id, courier_id, order_id, order_ts, delivery_ts, rate, order_sum, tip_sum
FROM ${logged_deliveries}
WHERE is_valid
