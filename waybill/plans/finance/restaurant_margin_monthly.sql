WITH facts AS (FROM fct_deliveries),
newest_orders AS (FROM dm_orders QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY id DESC) = 1)
SELECT restaurant_id, settlement_year, settlement_month, count(*) AS deliveries, sum(order_sum) AS orders_total_sum,
       round(sum(order_sum * 0.25), 5) AS order_processing_fee, round(sum(payout), 5) AS courier_payout_sum,
       round(sum(order_sum * 0.25 - payout), 5) AS margin
FROM ${priced_facts} LEFT JOIN newest_orders ON order_key = order_id
GROUP BY restaurant_id, settlement_year, settlement_month
