SELECT courier_id, settlement_year, settlement_month,
       CASE WHEN o.orders_count IS NULL THEN 'added' WHEN n.orders_count IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       o.orders_count AS old_orders_count, n.orders_count AS new_orders_count,
       o.courier_reward_sum AS old_reward_sum, n.courier_reward_sum AS new_reward_sum,
       (coalesce(n.courier_reward_sum, 0) - coalesce(o.courier_reward_sum, 0))::DECIMAL(19, 5) AS adjustment
FROM ${courier_ledger_monthly} o
FULL JOIN ${ledger_after_loads} n USING (courier_id, settlement_year, settlement_month)
WHERE o.orders_count IS DISTINCT FROM n.orders_count OR o.courier_reward_sum IS DISTINCT FROM n.courier_reward_sum
