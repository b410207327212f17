WITH ledgers AS (
    SELECT 'monthly' AS ledger_name, * FROM ${courier_ledger_monthly}
    UNION ALL
    SELECT 'as_coded', * FROM ${courier_ledger_as_coded}
),
entries AS (
    SELECT ledger_name, to_json(l) AS entry, courier_id IS NOT NULL
        AND count(*) OVER (PARTITION BY ledger_name, courier_id, settlement_year, settlement_month) > 1 AS is_repeated
    FROM ledgers l
),
column_lists AS (
    SELECT ['settlement_year', 'settlement_month'] AS periods,
           ['orders_count', 'orders_total_sum', 'rate_avg', 'order_processing_fee', 'courier_order_sum',
            'courier_tips_sum', 'courier_reward_sum'] AS measures
),
rules AS (
    SELECT 'not_null' AS kind, unnest(['courier_id', 'courier_name'] || periods || measures) AS name FROM column_lists
    UNION ALL SELECT 'positive', unnest(periods) FROM column_lists
    UNION ALL SELECT 'not_negative', unnest(measures) FROM column_lists
    UNION ALL SELECT 'unique_key', NULL
)
SELECT ledger_name, concat_ws(':', kind, name) AS rule_name, count(entry) AS checked_rows,
       count(entry) FILTER (CASE kind WHEN 'not_null' THEN (entry ->> name) IS NULL
                                      WHEN 'positive' THEN (entry ->> name)::DOUBLE <= 0
                                      WHEN 'not_negative' THEN (entry ->> name)::DOUBLE < 0
                                      ELSE is_repeated END) AS violating_rows
FROM (SELECT *, unnest(['monthly', 'as_coded']) AS ledger_name FROM rules) LEFT JOIN entries USING (ledger_name)
GROUP BY ledger_name, kind, name
