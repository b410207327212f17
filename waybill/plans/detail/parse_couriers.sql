SELECT id, update_ts, courier_id, courier_name FROM ${logged_couriers} WHERE is_valid
