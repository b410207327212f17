SELECT CASE WHEN o.id IS NULL THEN 'no_order'
            WHEN order_status IS DISTINCT FROM 'CLOSED' THEN 'not_closed'
            WHEN r.id IS NULL THEN 'no_restaurant'
            WHEN active_to IS NULL OR active_to <= TIMESTAMP '2024-07-01' THEN 'restaurant_expired'
            WHEN t.id IS NULL THEN 'no_timestamp'
            ELSE 'settled' END AS reason,
       restaurant_id, count(*) AS line_count, count(DISTINCT order_id) AS orders_count, sum(total_sum) AS total_sum
FROM fct_product_sales s
LEFT JOIN dm_orders o ON o.id = s.order_id
LEFT JOIN dm_restaurants r ON r.id = o.restaurant_id
LEFT JOIN dm_timestamps t ON t.id = o.timestamp_id
GROUP BY ALL
