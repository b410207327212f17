WITH ledgers AS (
    SELECT 1 AS run_no, * FROM ${courier_ledger_as_coded}
    UNION ALL
    SELECT 2, * FROM ${courier_ledger_monthly}
),
runs AS (
    SELECT run_no, count(settlement_year) AS ledger_size, coalesce(sum(courier_reward_sum), 0) AS reward,
           count(settlement_year) FILTER (NOT coalesce(
               courier_id IS NOT NULL AND courier_name IS NOT NULL AND settlement_year > 0 AND orders_count >= 0
               AND orders_total_sum >= 0 AND rate_avg >= 0 AND order_processing_fee >= 0 AND courier_order_sum >= 0
               AND courier_tips_sum >= 0 AND courier_reward_sum >= 0, false)) AS violating_rows
    FROM (VALUES (1), (2)) numbers(run_no) LEFT JOIN ledgers USING (run_no)
    GROUP BY run_no
),
settlements AS (FROM ${settlement_report} WHERE settlement_date IS NOT NULL)
SELECT r.run_no, r.violating_rows = 0 AS is_committed, r.violating_rows,
       if(kept.run_no IS NULL, 0, (SELECT count(*) FROM settlements)) AS settlement_rows,
       coalesce(kept.ledger_size, 0) AS ledger_rows,
       if(kept.run_no IS NULL, 0, (SELECT coalesce(sum(restaurant_reward_sum), 0) FROM settlements))
           AS restaurant_reward_total,
       coalesce(kept.reward, 0) AS courier_reward_total
FROM runs r ASOF LEFT JOIN (FROM runs WHERE violating_rows = 0) kept ON r.run_no >= kept.run_no
