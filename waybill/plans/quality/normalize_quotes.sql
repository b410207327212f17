SELECT log_name, id, replace(object_value, '''', '"') AS repaired_value,
       CASE WHEN json_valid(object_value) THEN json_type(object_value) = 'OBJECT' ELSE false END AS json_before,
       CASE WHEN json_valid(repaired_value) THEN json_type(repaired_value) = 'OBJECT' ELSE false END AS json_after
FROM ${log_payloads}
