WITH history AS (FROM ${courier_name_history}),
latest AS (FROM ${parse_deliveries} QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY id DESC) = 1)
SELECT delivery_id, courier_id, order_ts,
       max(version_no) FILTER (active_from <= order_ts) AS version_no,
       arg_max(courier_name, version_no) FILTER (active_from <= order_ts) AS courier_name,
       arg_max(courier_name, version_no) AS current_name
FROM latest LEFT JOIN history USING (courier_id)
GROUP BY delivery_id, courier_id, order_ts
