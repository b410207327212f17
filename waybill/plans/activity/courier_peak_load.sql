WITH steps AS (
    SELECT courier_id, unnest([order_ts, delivery_ts]) AS moment, unnest([1, -1]) AS step
    FROM fct_deliveries
    WHERE delivery_ts > order_ts
),
levels AS (SELECT *, sum(step) OVER (PARTITION BY courier_id ORDER BY moment) AS open_now FROM steps)
SELECT courier_id, count(*) // 2 AS deliveries, max(open_now)::BIGINT AS peak_open,
       first(moment ORDER BY open_now DESC, moment) AS peak_ts
FROM levels
GROUP BY courier_id
