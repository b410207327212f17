SELECT settlement_year, settlement_month,
       (row_number() OVER (one_month ORDER BY courier_reward_sum DESC, courier_id))::INTEGER AS place,
       courier_id, courier_name, orders_count, courier_reward_sum,
       courier_reward_sum::DOUBLE / nullif(sum(courier_reward_sum) OVER one_month, 0)::DOUBLE AS reward_share
FROM ${courier_ledger_monthly}
WINDOW one_month AS (PARTITION BY settlement_year, settlement_month)
QUALIFY place <= 10
