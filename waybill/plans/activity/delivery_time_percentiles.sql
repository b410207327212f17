WITH durations AS (
    SELECT courier_id, year(order_ts)::INTEGER AS settlement_year, month(order_ts)::INTEGER AS settlement_month,
           count(*) AS deliveries, list_sort(list((epoch_us(delivery_ts) - epoch_us(order_ts)) // 1000000)) AS sorted
    FROM fct_deliveries
    WHERE delivery_ts > order_ts
    GROUP BY ALL
)
SELECT * EXCLUDE (sorted), sorted[(deliveries * 50 + 99) // 100] AS p50_seconds,
       sorted[(deliveries * 90 + 99) // 100] AS p90_seconds, sorted[(deliveries * 99 + 99) // 100] AS p99_seconds
FROM durations
