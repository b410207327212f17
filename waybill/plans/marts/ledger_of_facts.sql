-- The monthly ledger of "facts" and "couriers", which the enclosing statement defines.
SELECT courier_id, courier_name, settlement_year, settlement_month, count(*)::INTEGER AS orders_count,
       try_cast(sum(order_sum) AS DECIMAL(19, 5)) AS orders_total_sum,
       try_cast((20 * sum(rate) + sign(sum(rate)) * count(*)) // (2 * count(*)) * 0.1 AS DECIMAL(2, 1)) AS rate_avg,
       try_cast(round(sum(order_sum * 0.25), 5) AS DECIMAL(19, 5)) AS order_processing_fee,
       try_cast(round(sum(payout), 5) AS DECIMAL(19, 5)) AS courier_order_sum,
       try_cast(sum(tip_sum) AS DECIMAL(19, 5)) AS courier_tips_sum,
       try_cast(round(sum(payout + tip_sum * 0.95), 5) AS DECIMAL(19, 5)) AS courier_reward_sum
FROM ${priced_facts} LEFT JOIN (SELECT courier_id, courier_name FROM couriers) USING (courier_id)
GROUP BY courier_id, courier_name, settlement_year, settlement_month
