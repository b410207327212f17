SELECT *, concat_ws(',',
    if(order_id IS NULL, 'order_id_null', NULL), if(order_ts IS NULL, 'order_ts_null', NULL),
    if(delivery_id IS NULL, 'delivery_id_null', NULL), if(courier_id IS NULL, 'courier_id_null', NULL),
    if(delivery_ts IS NULL, 'delivery_ts_null', NULL), if(rate IS NULL, 'rate_null', NULL),
    if(order_sum IS NULL, 'order_sum_null', NULL), if(tip_sum IS NULL, 'tip_sum_null', NULL),
    if(isnan(rate) OR rate <= 0.5, 'rate_not_positive', NULL)) AS violations
FROM flat_deliveries
WHERE violations <> ''
