-- Every row of "facts", which the enclosing statement defines, with its tier and payout.
WITH rated AS (
    SELECT *, year(order_ts)::INTEGER AS settlement_year, month(order_ts)::INTEGER AS settlement_month,
           sum(rate) OVER courier_month * 10 AS tenths, count(*) OVER courier_month AS ratings
    FROM facts
    WINDOW courier_month AS (PARTITION BY courier_id, year(order_ts), month(order_ts))
)
SELECT *,
       CASE WHEN tenths < 40 * ratings THEN 1 WHEN tenths < 45 * ratings THEN 2
            WHEN tenths < 49 * ratings THEN 3 ELSE 4 END AS tier,
       ([0.05, 0.07, 0.08, 0.10][tier] * order_sum)::DECIMAL(21, 7) AS share_payout,
       greatest(share_payout, [100, 150, 175, 200][tier])::DECIMAL(21, 7) AS payout
FROM rated
