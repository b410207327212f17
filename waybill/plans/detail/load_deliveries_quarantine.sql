WITH taken AS (FROM ${gated_deliveries} WHERE is_valid AND courier_id IN (SELECT courier_id FROM ${load_couriers}))
SELECT n.* EXCLUDE (id),
       CASE WHEN o.id IS NULL THEN 'inserted'
            WHEN (n.courier_id, n.order_id, n.order_ts, n.delivery_ts, n.rate, n.order_sum, n.tip_sum)
               = (o.courier_id, o.order_id, o.order_ts, o.delivery_ts, o.rate, o.order_sum, o.tip_sum) THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM ${upserted_facts} n LEFT JOIN fct_deliveries o ON o.delivery_id = n.delivery_id
