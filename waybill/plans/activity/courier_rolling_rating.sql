WITH rolling AS (
    SELECT delivery_id, courier_id, order_ts, count(*) OVER thirty_days AS n, sum(rate) OVER thirty_days AS stars
    FROM fct_deliveries
    WINDOW thirty_days AS (PARTITION BY courier_id ORDER BY epoch_us(order_ts)
                           RANGE BETWEEN 30 * 86400000000 - 1 PRECEDING AND CURRENT ROW)
)
SELECT delivery_id, courier_id, order_ts, n AS period_deliveries, stars / n AS rolling_rate,
       CASE WHEN 10 * stars < 40 * n THEN 1 WHEN 10 * stars < 45 * n THEN 2 WHEN 10 * stars < 49 * n THEN 3
            ELSE 4 END AS tier
FROM rolling
