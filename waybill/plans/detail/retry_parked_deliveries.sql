WITH winners AS (
    FROM ${gated_deliveries}
    WHERE is_valid AND courier_id IN (SELECT courier_id FROM ${load_couriers})
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY id DESC) = 1
),
taken AS (FROM ${gated_deliveries} WHERE is_valid AND courier_id IN (SELECT courier_id FROM dm_couriers))
SELECT n.delivery_id, n.id AS log_id,
       CASE WHEN o.id IS NULL THEN 'inserted'
            WHEN (n.courier_id, n.order_id, n.order_ts, n.delivery_ts, n.rate, n.order_sum, n.tip_sum)
               = (o.courier_id, o.order_id, o.order_ts, o.delivery_ts, o.rate, o.order_sum, o.tip_sum) THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM winners n LEFT JOIN ${upserted_facts} o ON o.delivery_id = n.delivery_id
WHERE n.courier_id NOT IN (SELECT courier_id FROM dm_couriers)
