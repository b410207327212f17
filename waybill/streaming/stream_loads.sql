WITH taken_couriers AS (
    FROM ${logged_couriers}
    WHERE id > (SELECT courier_cursor FROM ${stored_cursors})
    QUALIFY bool_and(is_valid) OVER (ORDER BY id)
),
couriers AS (
    SELECT courier_id, courier_name FROM dm_couriers
    UNION ALL
    SELECT courier_id, arg_min(courier_name, id) FROM taken_couriers ANTI JOIN dm_couriers USING (courier_id)
    GROUP BY courier_id
),
taken AS (
    FROM ${logged_deliveries} LEFT JOIN couriers USING (courier_id)
    WHERE id > (SELECT delivery_cursor FROM ${stored_cursors})
    QUALIFY bool_and(is_valid AND courier_name IS NOT NULL) OVER (ORDER BY id)
)
SELECT f.* EXCLUDE (id, log_id), c.courier_name
FROM ${upserted_facts} f LEFT JOIN couriers c ON c.courier_id = f.courier_id
