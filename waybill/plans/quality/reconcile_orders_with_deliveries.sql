WITH measured AS (
    SELECT order_key,
           (SELECT count(*) FROM dm_orders o WHERE o.order_key = k.order_key) AS order_rows,
           (SELECT count(*) FROM fct_deliveries f WHERE f.order_id = k.order_key) AS deliveries,
           (SELECT sum(total_sum) FROM dm_orders o JOIN fct_product_sales s ON s.order_id = o.id
            WHERE o.order_key = k.order_key) AS lines_total,
           (SELECT arg_max(order_sum, id) FROM fct_deliveries f WHERE f.order_id = k.order_key) AS delivered_sum,
           EXISTS (FROM dm_orders o WHERE o.order_key = k.order_key AND order_status = 'CLOSED') AS is_closed
    FROM (SELECT order_key FROM dm_orders WHERE order_key IS NOT NULL UNION SELECT order_id FROM fct_deliveries) k
)
SELECT * EXCLUDE (is_closed),
       CASE WHEN order_rows = 0 THEN 'no_order' WHEN deliveries = 0 THEN 'no_delivery'
            WHEN NOT is_closed THEN 'not_closed' WHEN lines_total IS NULL THEN 'no_amount'
            WHEN lines_total <> delivered_sum THEN 'amount_differs' ELSE 'ok' END AS finding
FROM measured
