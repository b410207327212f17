SELECT id, delivery_id, coalesce(order_sum, 0) AS order_sum, coalesce(tip_sum, 0) AS tip_sum,
       NOT json_exists(doc, 'sum') AS sum_defaulted, NOT json_exists(doc, 'tip_sum') AS tip_defaulted
FROM ${logged_deliveries} d
WHERE delivery_id IS NOT NULL AND courier_id IS NOT NULL AND order_id IS NOT NULL
  AND order_ts IS NOT NULL AND delivery_ts IS NOT NULL AND rate IS NOT NULL
  AND (d.order_sum IS NOT NULL OR sum_defaulted) AND (d.tip_sum IS NOT NULL OR tip_defaulted)
