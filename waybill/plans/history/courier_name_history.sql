WITH sightings AS (
    SELECT courier_id, courier_name, active_from, NULL AS log_id FROM dm_couriers
    UNION ALL
    SELECT courier_id, courier_name, update_ts, id FROM ${parse_couriers}
),
starts AS (
    FROM sightings
    QUALIFY courier_name IS DISTINCT FROM lag(courier_name) OVER (PARTITION BY courier_id ORDER BY log_id NULLS FIRST)
)
SELECT courier_id, (row_number() OVER versions)::INTEGER AS version_no, courier_name, active_from,
       coalesce(lead(active_from) OVER versions, TIMESTAMP '2099-12-31') AS active_to,
       lead(active_from) OVER versions IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY courier_id ORDER BY log_id NULLS FIRST)
