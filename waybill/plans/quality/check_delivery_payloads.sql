WITH delivery_log AS (FROM ${logged_deliveries}),
checked AS (
    SELECT id, doc, rate_as_sent,
           unnest(['delivery_id', 'courier_id', 'order_id', 'order_ts', 'delivery_ts', 'rate', 'sum', 'tip_sum'])
               AS field_name,
           unnest([delivery_id IS NULL, courier_id IS NULL, order_id IS NULL, order_ts IS NULL, delivery_ts IS NULL,
                   rate IS NULL, order_sum IS NULL, tip_sum IS NULL]) AS is_unusable
    FROM delivery_log
    WHERE doc IS NOT NULL
)
SELECT id, 'payload' AS field_name, 'unreadable' AS problem FROM delivery_log WHERE doc IS NULL
UNION ALL
SELECT id, field_name,
       CASE WHEN NOT json_exists(doc, field_name) THEN 'missing'
            WHEN json_type(doc, field_name) = 'NULL' THEN 'null'
            WHEN field_name = 'rate' AND rate_as_sent <= 0.5 THEN 'not_positive'
            ELSE 'bad_value' END
FROM checked
WHERE is_unusable
