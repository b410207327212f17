-- Loads only move forward, so each run is described by the rows that it would accept from the first cursor.
WITH courier_batch AS MATERIALIZED (FROM ${logged_couriers} WHERE id > (SELECT courier_cursor FROM ${stored_cursors})),
delivery_batch AS MATERIALIZED (
    SELECT id, courier_id, delivery_id, is_valid, delivery_id NOT IN (SELECT delivery_id FROM fct_deliveries) AS is_new
    FROM ${logged_deliveries}
    WHERE id > (SELECT delivery_cursor FROM ${stored_cursors})
),
runs AS (
    SELECT run_ts, (SELECT max(id) FROM raw_couriers WHERE update_ts < run_ts) AS courier_horizon,
           (SELECT max(id) FROM raw_deliveries WHERE update_ts < run_ts) AS delivery_horizon
    FROM generate_series(TIMESTAMP '2024-05-21', TIMESTAMP '2024-07-01', INTERVAL 1 DAY) days(run_ts)
),
known AS (
    SELECT courier_id, min(run_ts) AS since
    FROM (FROM runs JOIN courier_batch ON id <= courier_horizon QUALIFY bool_and(is_valid) OVER (PARTITION BY run_ts))
    GROUP BY courier_id
),
seen AS (
    SELECT r.run_ts, d.*, min(d.id) FILTER (d.courier_id IS NOT NULL AND k.courier_id IS NULL AND c.id IS NULL)
        OVER (PARTITION BY r.run_ts) AS stop_id
    FROM runs r
    LEFT JOIN delivery_batch d ON d.id <= delivery_horizon
    LEFT JOIN known k ON k.since <= r.run_ts AND k.courier_id = d.courier_id
    LEFT JOIN dm_couriers c ON c.courier_id = d.courier_id
),
attempts AS (
    SELECT run_ts, stop_id, count(id) AS seen_rows, count(id) FILTER (is_accepted) AS accepted_rows,
           max(id) FILTER (is_accepted) AS last_id, count(*) FILTER (is_accepted AND NOT is_valid) > 0 AS has_failed,
           count(DISTINCT delivery_id) FILTER (is_accepted AND is_new) AS new_facts
    FROM (SELECT *, coalesce(id < stop_id, true) AS is_accepted FROM seen)
    GROUP BY run_ts, stop_id
)
SELECT run_ts,
       CASE WHEN has_failed THEN 'failed' WHEN stop_id IS NOT NULL THEN 'blocked' ELSE 'done' END AS outcome,
       if(has_failed, NULL, stop_id) AS blocking_id,
       coalesce(max(last_id) FILTER (NOT has_failed) OVER so_far, (SELECT delivery_cursor FROM ${stored_cursors}))
           AS cursor_after,
       seen_rows - coalesce(max(accepted_rows) FILTER (NOT has_failed) OVER so_far, 0) AS rows_waiting,
       (SELECT count(*) FROM fct_deliveries) + coalesce(max(new_facts) FILTER (NOT has_failed) OVER so_far, 0)
           AS fact_rows
FROM attempts
WINDOW so_far AS (ORDER BY run_ts)
