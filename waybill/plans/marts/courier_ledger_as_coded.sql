WITH lifetime AS (
    SELECT courier_id, count(*) AS n, sum(rate) * 10 AS tenths,
           sum(order_sum)::DECIMAL(30, 5) AS total, sum(tip_sum)::DECIMAL(30, 5) AS tips
    FROM fct_deliveries
    GROUP BY courier_id
),
paid AS (
    SELECT *, 1 + (tenths >= 40 * n)::INTEGER + (tenths >= 45 * n)::INTEGER + (tenths > 49 * n)::INTEGER AS tier,
           if(tenths = 49 * n, NULL, greatest(total * [0.05, 0.07, 0.08, 0.10][tier], 100)) AS payout
    FROM lifetime
)
SELECT DISTINCT c.courier_id, c.courier_name, settlement_year, settlement_month, n::INTEGER AS orders_count,
       try_cast(total AS DECIMAL(19, 5)) AS orders_total_sum,
       try_cast((2 * tenths + sign(tenths) * n) // (2 * n) * 0.1 AS DECIMAL(2, 1)) AS rate_avg,
       try_cast(round(total * 0.25, 5) AS DECIMAL(19, 5)) AS order_processing_fee,
       try_cast(round(payout, 5) AS DECIMAL(19, 5)) AS courier_order_sum,
       try_cast(tips AS DECIMAL(19, 5)) AS courier_tips_sum,
       try_cast(round((payout + tips) * 0.95, 5) AS DECIMAL(19, 5)) AS courier_reward_sum
FROM (SELECT DISTINCT courier_id, year(order_ts)::INTEGER AS settlement_year,
             month(order_ts)::INTEGER AS settlement_month FROM fct_deliveries) m
JOIN paid p ON p.courier_id = m.courier_id
LEFT JOIN dm_couriers c ON c.courier_id = m.courier_id
