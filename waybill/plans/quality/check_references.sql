WITH links AS (
    SELECT 'fct_deliveries.courier_id' AS link_name, courier_id AS link,
           EXISTS (FROM dm_couriers p WHERE p.courier_id = c.courier_id) AS is_known FROM fct_deliveries c
    UNION ALL
    SELECT 'flat_deliveries.courier_id', courier_id,
           EXISTS (FROM dm_couriers p WHERE p.courier_id = c.courier_id) FROM flat_deliveries c
    UNION ALL
    SELECT 'dm_orders.restaurant_id', restaurant_id::VARCHAR,
           EXISTS (FROM dm_restaurants p WHERE p.id = c.restaurant_id) FROM dm_orders c
    UNION ALL
    SELECT 'dm_orders.timestamp_id', timestamp_id::VARCHAR,
           EXISTS (FROM dm_timestamps p WHERE p.id = c.timestamp_id) FROM dm_orders c
    UNION ALL
    SELECT 'fct_product_sales.order_id', order_id::VARCHAR,
           EXISTS (FROM dm_orders p WHERE p.id = c.order_id) FROM fct_product_sales c
)
SELECT link_name, count(is_known) AS child_rows, count(is_known) - count(link) AS null_rows,
       count(link) FILTER (NOT is_known) AS orphan_rows, count(DISTINCT link) FILTER (NOT is_known) AS orphan_keys
FROM unnest(['fct_deliveries.courier_id', 'flat_deliveries.courier_id', 'dm_orders.restaurant_id',
             'dm_orders.timestamp_id', 'fct_product_sales.order_id']) link_names(link_name)
LEFT JOIN links USING (link_name)
GROUP BY link_name
