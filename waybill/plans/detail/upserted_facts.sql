-- The facts after an upsert of the log rows in "taken", which the enclosing statement defines.
WITH winners AS (FROM taken QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY id DESC) = 1)
SELECT f.*, NULL::BIGINT AS log_id FROM fct_deliveries f ANTI JOIN winners USING (delivery_id)
UNION ALL
SELECT coalesce(f.id, (SELECT coalesce(max(id), 0) FROM fct_deliveries)
                      + row_number() OVER (PARTITION BY f.id IS NULL ORDER BY w.id)),
       w.delivery_id, w.courier_id, w.order_id, w.order_ts, w.delivery_ts, w.rate, w.order_sum, w.tip_sum, w.id
FROM winners w LEFT JOIN fct_deliveries f ON f.delivery_id = w.delivery_id
