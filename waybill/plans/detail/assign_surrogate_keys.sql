SELECT delivery_id, id, false AS is_new FROM fct_deliveries
UNION ALL
SELECT delivery_id, (SELECT coalesce(max(id), 0) FROM fct_deliveries) + row_number() OVER (ORDER BY min(id)), true
FROM ${parse_deliveries} ANTI JOIN fct_deliveries USING (delivery_id)
GROUP BY delivery_id
