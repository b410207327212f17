SELECT * FROM dm_couriers WHERE courier_id IN (SELECT courier_id FROM flat_deliveries)
