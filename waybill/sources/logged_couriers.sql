-- Every row of the raw courier log with its typed fields.
SELECT *,
       if(json_type(doc, '_id') = 'VARCHAR', doc ->> '_id', NULL) AS courier_id,
       if(json_type(doc, 'name') = 'VARCHAR', doc ->> 'name', NULL) AS courier_name,
       courier_id IS NOT NULL AND courier_name IS NOT NULL AS is_valid
FROM ${log_payloads}
WHERE log_name = 'couriers'
