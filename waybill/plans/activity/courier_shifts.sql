WITH spans AS (
    SELECT *, greatest(order_ts, delivery_ts) AS end_ts,
           max(greatest(order_ts, delivery_ts)) OVER (PARTITION BY courier_id ORDER BY epoch_us(order_ts)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM fct_deliveries
),
numbered AS (
    SELECT *, count(*) FILTER (order_ts > busy_until + INTERVAL 60 MINUTE)
        OVER (PARTITION BY courier_id ORDER BY order_ts) AS shift_no
    FROM spans
)
SELECT courier_id, min(order_ts) AS shift_start, max(end_ts) AS shift_end, count(*) AS deliveries,
       sum(order_sum) AS orders_total_sum, sum(tip_sum) AS tips_sum
FROM numbered
GROUP BY courier_id, shift_no
