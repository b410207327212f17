SELECT courier_id, count(*)::INTEGER AS months, sum(w.courier_reward_sum) AS written_reward,
       sum(c.courier_reward_sum) AS coded_reward, coded_reward - written_reward AS overpayment
FROM ${courier_ledger_monthly} w
JOIN ${courier_ledger_as_coded} c USING (courier_id, settlement_year, settlement_month)
GROUP BY courier_id
