SELECT f.*, c.courier_name
FROM fct_deliveries f LEFT JOIN dm_couriers c ON c.courier_id = f.courier_id
WHERE f.delivery_id IN (SELECT delivery_id FROM flat_deliveries)
