SELECT delivery_id, courier_id, order_ts, count(*) OVER courier AS orders_count,
       sum(order_sum) OVER courier AS orders_total_sum, sum(rate) OVER courier / count(*) OVER courier AS rate_avg,
       sum(tip_sum) OVER courier AS courier_tips_sum
FROM fct_deliveries
WINDOW courier AS (PARTITION BY courier_id)
