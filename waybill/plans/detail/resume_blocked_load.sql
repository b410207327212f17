-- Loads only move forward, so each run is described by the rows that it would accept from the first cursor.
WITH batch AS MATERIALIZED (
    SELECT *, min(id) FILTER (courier_id IS NOT NULL AND courier_id NOT IN (SELECT courier_id FROM dm_couriers))
        OVER () AS early_blocking_id
    FROM ${gated_deliveries}
),
stops AS (
    SELECT run_no, (SELECT if(run_no < 3, max(early_blocking_id), max(blocking_id)) FROM batch) AS stop_id
    FROM (VALUES (1), (2), (3)) runs(run_no)
),
attempts AS (
    SELECT run_no, stop_id, count(*) FILTER (NOT is_valid) > 0 AS has_failed, max(id) AS last_id
    FROM stops LEFT JOIN batch ON coalesce(id < stop_id, true)
    GROUP BY run_no, stop_id
),
progress AS (
    SELECT *, (SELECT delivery_cursor FROM ${stored_cursors}) AS first_cursor,
           max(last_id) FILTER (NOT has_failed) OVER (ORDER BY run_no) AS reached
    FROM attempts
),
moves AS (
    SELECT *, coalesce(reached, first_cursor) AS cursor_after,
           coalesce(lag(reached) OVER (ORDER BY run_no), first_cursor) AS cursor_before
    FROM progress
),
facts AS (
    SELECT run_no, order_sum
    FROM moves JOIN (SELECT delivery_id, order_sum, id FROM batch
                     UNION ALL SELECT delivery_id, order_sum, NULL FROM fct_deliveries)
                 ON coalesce(id <= cursor_after, true)
    QUALIFY row_number() OVER (PARTITION BY run_no, delivery_id ORDER BY id DESC NULLS LAST) = 1
)
SELECT run_no,
       CASE WHEN has_failed THEN 'failed' WHEN stop_id IS NOT NULL THEN 'blocked' ELSE 'done' END AS outcome,
       if(has_failed, NULL, stop_id) AS blocking_id,
       (SELECT courier_id FROM batch WHERE id = stop_id AND NOT has_failed) AS blocking_courier_id,
       (SELECT count(*) FROM batch WHERE id > cursor_before AND id <= cursor_after) AS rows_consumed,
       cursor_after,
       (SELECT count(*) FROM facts f WHERE f.run_no = m.run_no) AS fact_rows,
       (SELECT coalesce(sum(order_sum), 0) FROM facts f WHERE f.run_no = m.run_no) AS orders_total_sum
FROM moves m
