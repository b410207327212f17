WITH courier_log AS (FROM ${logged_couriers}),
known AS (
    SELECT courier_id FROM dm_couriers
    UNION
    SELECT courier_id FROM courier_log WHERE NOT EXISTS (FROM courier_log WHERE NOT is_valid)
),
accepted AS (
    FROM ${logged_deliveries}
    QUALIFY coalesce(id < min(id) FILTER (courier_id IS NOT NULL AND courier_id NOT IN (FROM known)) OVER (), true)
),
taken AS (FROM accepted QUALIFY bool_and(is_valid) OVER ()),
attempts AS (
    SELECT 'dm_couriers' AS target_table, count(*) FILTER (NOT is_valid) AS invalid_rows,
           min(id) FILTER (NOT is_valid) AS first_invalid_id, max(id) AS last_id,
           (SELECT count(*) FROM known) AS table_rows
    FROM courier_log
    UNION ALL
    SELECT 'fct_deliveries', count(*) FILTER (NOT is_valid), min(id) FILTER (NOT is_valid), max(id),
           (SELECT count(*) FROM ${upserted_facts})
    FROM accepted
)
SELECT target_table, invalid_rows = 0 AS is_committed, invalid_rows, first_invalid_id,
       coalesce(if(is_committed, last_id, NULL), -1) AS cursor_after, table_rows
FROM attempts
