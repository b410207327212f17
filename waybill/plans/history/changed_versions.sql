-- The valid log rows that are their delivery's first or differ from the one before.
WITH valued AS (
    SELECT *, struct_pack(courier_id, order_id, order_ts, delivery_ts, rate, order_sum, tip_sum) AS own
    FROM ${parse_deliveries}
)
SELECT *, lag(own) OVER (PARTITION BY delivery_id ORDER BY id) AS previous
FROM valued
QUALIFY own IS DISTINCT FROM previous
