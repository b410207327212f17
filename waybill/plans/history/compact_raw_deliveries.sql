SELECT id, object_value, update_ts, is_valid, if(is_valid, count(*) OVER copies - 1, 0) AS rows_replaced
FROM ${logged_deliveries}
WINDOW copies AS (PARTITION BY is_valid, delivery_id)
QUALIFY NOT is_valid OR id = max(id) OVER copies
