WITH versions AS (
    SELECT id, update_ts, delivery_id, courier_id, order_ts, order_sum, tip_sum FROM ${parse_deliveries}
    UNION ALL
    SELECT NULL, TIMESTAMP '-infinity', delivery_id, courier_id, order_ts, order_sum, tip_sum FROM fct_deliveries
),
known AS (
    FROM generate_series(TIMESTAMP '2024-05-27', TIMESTAMP '2024-07-01', INTERVAL 7 DAY) mondays(snapshot_ts)
    JOIN versions ON update_ts < snapshot_ts
    QUALIFY row_number() OVER (PARTITION BY snapshot_ts, delivery_id ORDER BY id DESC NULLS LAST) = 1
)
SELECT snapshot_ts, year(order_ts)::INTEGER AS settlement_year, month(order_ts)::INTEGER AS settlement_month,
       count(*) AS deliveries, count(DISTINCT courier_id) AS couriers,
       sum(order_sum) AS orders_total_sum, sum(tip_sum) AS tips_sum
FROM known
GROUP BY ALL
