-- One row with the cursors of both loads.
WITH positions AS (
    SELECT workflow_key, CASE WHEN json_valid(workflow_settings) THEN
        if(json_type(workflow_settings, 'last_loaded_id') IN ('BIGINT', 'UBIGINT'),
           try_cast(workflow_settings ->> 'last_loaded_id' AS BIGINT), NULL) END AS last_id
    FROM wf_settings
)
SELECT coalesce(max(last_id) FILTER (workflow_key = 'courier_from_stg_to_dds_workflow'), -1) AS courier_cursor,
       coalesce(max(last_id) FILTER (workflow_key = 'deliveries_raw_to_dds_workflow'), -1) AS delivery_cursor
FROM positions
