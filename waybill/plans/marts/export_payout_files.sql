SELECT courier_id, settlement_year, settlement_month, courier_name, orders_count, courier_reward_sum
FROM ${courier_ledger_monthly}
