WITH classified AS (
    SELECT coalesce(min(f.order_ts), min(s.order_ts))::DATE AS order_date, count(s.delivery_id) AS flat_rows,
           CASE WHEN count(f.id) = 0 THEN 'only_flat'
                WHEN count(s.delivery_id) = 0 THEN 'only_fact'
                WHEN bool_and(coalesce(
                    s.courier_id = f.courier_id AND s.order_id = f.order_id AND s.order_ts = f.order_ts
                    AND s.delivery_ts = f.delivery_ts AND s.rate = f.rate AND s.order_sum = f.order_sum
                    AND s.tip_sum = f.tip_sum, false)) THEN 'equal'
                ELSE 'differs' END AS finding
    FROM (FROM flat_deliveries WHERE delivery_id IS NOT NULL) s
    FULL JOIN fct_deliveries f ON f.delivery_id = s.delivery_id
    GROUP BY coalesce(s.delivery_id, f.delivery_id)
)
SELECT order_date, finding, count(*) AS deliveries, sum(flat_rows)::BIGINT AS flat_rows
FROM classified
GROUP BY order_date, finding
