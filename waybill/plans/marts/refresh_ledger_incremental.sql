WITH loaded AS (FROM ${load_deliveries}),
changed AS ((FROM loaded EXCEPT FROM fct_deliveries) UNION ALL (FROM fct_deliveries EXCEPT FROM loaded))
SELECT l.*,
       EXISTS (FROM changed c WHERE c.courier_id = l.courier_id AND year(c.order_ts) = l.settlement_year
                                AND month(c.order_ts) = l.settlement_month)
       OR (courier_name IS NOT NULL AND courier_id NOT IN (SELECT courier_id FROM dm_couriers)) AS is_touched
FROM ${ledger_after_loads} l
