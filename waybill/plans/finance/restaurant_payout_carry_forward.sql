WITH RECURSIVE days AS MATERIALIZED (
    SELECT restaurant_id, settlement_date, coalesce(restaurant_reward_sum, 0) AS reward,
           row_number() OVER (PARTITION BY restaurant_id ORDER BY settlement_date) AS day_no
    FROM ${settlement_report}
    WHERE settlement_date IS NOT NULL
),
debts(restaurant_id, day_no, debt_before) AS (
    SELECT restaurant_id, day_no, 0::DECIMAL(38, 5) FROM days WHERE day_no = 1
    UNION ALL
    SELECT restaurant_id, day_no + 1, greatest(debt_before - reward, 0)
    FROM debts JOIN days USING (restaurant_id, day_no)
)
SELECT restaurant_id, settlement_date, reward, debt_before, greatest(reward - debt_before, 0) AS payable,
       greatest(debt_before - reward, 0) AS debt_after
FROM days JOIN debts USING (restaurant_id, day_no)
