WITH workflows AS (
    SELECT 'courier_from_stg_to_dds_workflow' AS workflow_key, 'couriers' AS log_name, courier_cursor AS last_loaded_id
    FROM ${stored_cursors}
    UNION ALL
    SELECT 'deliveries_raw_to_dds_workflow', 'deliveries', delivery_cursor FROM ${stored_cursors}
)
SELECT workflow_key, last_loaded_id, count(id) AS backlog_rows,
       coalesce(sum(strlen(object_value)), 0)::BIGINT AS backlog_bytes, min(update_ts) AS oldest_update_ts,
       coalesce(max(id), last_loaded_id) AS high_water_id
FROM workflows w LEFT JOIN ${log_payloads} l ON l.log_name = w.log_name AND l.id > w.last_loaded_id
GROUP BY workflow_key, last_loaded_id
