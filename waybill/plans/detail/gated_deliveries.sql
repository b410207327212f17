-- The delivery backlog, with the id of the row that blocks it once the couriers are loaded.
SELECT *,
       min(id) FILTER (courier_id IS NOT NULL AND courier_id NOT IN (SELECT courier_id FROM ${load_couriers}))
           OVER () AS blocking_id,
       coalesce(id < blocking_id, true) AS is_accepted
FROM ${logged_deliveries}
WHERE id > (SELECT delivery_cursor FROM ${stored_cursors})
