WITH courier_batch AS (FROM ${logged_couriers} WHERE id > (SELECT courier_cursor FROM ${stored_cursors})),
newcomers AS (
    FROM courier_batch ANTI JOIN dm_couriers USING (courier_id)
    WHERE NOT EXISTS (FROM courier_batch WHERE NOT is_valid)
    QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY id) = 1
)
SELECT * FROM dm_couriers
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM dm_couriers) + row_number() OVER (ORDER BY id),
       courier_id, courier_name, update_ts, TIMESTAMP '2099-12-31'
FROM newcomers
