SELECT id, delivery_id, (row_number() OVER (PARTITION BY delivery_id ORDER BY id))::INTEGER AS version_no, update_ts,
       nullif(concat_ws(',',
           if(courier_id <> previous.courier_id, 'courier_id', NULL),
           if(order_id <> previous.order_id, 'order_id', NULL),
           if(order_ts <> previous.order_ts, 'order_ts', NULL),
           if(delivery_ts <> previous.delivery_ts, 'delivery_ts', NULL),
           if(rate <> previous.rate, 'rate', NULL),
           if(order_sum <> previous.order_sum, 'order_sum', NULL),
           if(tip_sum <> previous.tip_sum, 'tip_sum', NULL)), '') AS changed_fields,
       (order_sum - previous.order_sum)::DECIMAL(38, 5) AS order_sum_change,
       (tip_sum - previous.tip_sum)::DECIMAL(38, 5) AS tip_sum_change
FROM ${changed_versions}
