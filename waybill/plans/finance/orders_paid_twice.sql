WITH facts AS (FROM fct_deliveries),
placed AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY delivery_ts, id) AS place FROM ${priced_facts})
SELECT order_id, count(*) AS deliveries, count(DISTINCT courier_id) AS couriers,
       min(delivery_id) FILTER (place = 1) AS first_delivery_id, round(sum(payout), 5) AS payout_sum,
       round(sum(payout) FILTER (place > 1), 5) AS extra_payout_sum
FROM placed
GROUP BY order_id
HAVING count(*) > 1
