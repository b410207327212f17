WITH keyed AS (
    SELECT 'flat_deliveries.delivery_id' AS key_name, delivery_id AS key_value, to_json(t) AS whole_row
    FROM flat_deliveries t
    UNION ALL SELECT 'dm_orders.order_key', order_key, to_json(t) FROM dm_orders t
    UNION ALL SELECT 'fct_deliveries.delivery_id', delivery_id, to_json(t) FROM fct_deliveries t
    UNION ALL SELECT 'dm_couriers.courier_id', courier_id, to_json(t) FROM dm_couriers t
)
SELECT key_name, key_value, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY key_name, key_value
HAVING count(*) > 1
