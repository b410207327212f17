WITH courier_run AS (
    SELECT count(*) AS batch_rows, max(id) AS last_id, count(*) FILTER (NOT is_valid) > 0 AS has_failed
    FROM ${logged_couriers}
    WHERE id > (SELECT courier_cursor FROM ${stored_cursors})
),
delivery_run AS (
    SELECT count(*) AS batch_rows, count(*) FILTER (is_accepted) AS accepted_rows,
           max(id) FILTER (is_accepted) AS last_id, max(blocking_id) AS blocker,
           CASE WHEN (SELECT has_failed FROM courier_run) THEN 'skipped'
                WHEN count(*) FILTER (is_accepted AND NOT is_valid) > 0 THEN 'failed'
                WHEN max(blocking_id) IS NOT NULL THEN 'blocked' ELSE 'done' END AS outcome
    FROM ${gated_deliveries}
),
runs AS (
    SELECT 'courier_from_stg_to_dds_workflow' AS workflow_key, if(has_failed, 'failed', 'done') AS outcome,
           (SELECT courier_cursor FROM ${stored_cursors}) AS cursor_before, last_id, batch_rows,
           batch_rows AS accepted_rows, NULL::BIGINT AS blocker,
           (SELECT count(*) FROM dm_couriers) AS rows_before, (SELECT count(*) FROM ${load_couriers}) AS rows_after
    FROM courier_run
    UNION ALL
    SELECT 'deliveries_raw_to_dds_workflow', outcome, (SELECT delivery_cursor FROM ${stored_cursors}), last_id,
           batch_rows, accepted_rows, blocker,
           (SELECT count(*) FROM fct_deliveries), (SELECT count(*) FROM ${load_deliveries})
    FROM delivery_run
)
SELECT workflow_key, outcome, cursor_before,
       coalesce(if(outcome IN ('done', 'blocked'), last_id, NULL), cursor_before) AS cursor_after,
       if(outcome IN ('done', 'blocked'), accepted_rows, 0) AS rows_consumed,
       batch_rows - rows_consumed AS rows_waiting,
       if(outcome = 'blocked', blocker, NULL) AS blocking_id,
       if(outcome IN ('done', 'blocked'), rows_after - rows_before, 0) AS rows_inserted,
       rows_before + rows_inserted AS table_rows
FROM runs
