WITH courier_log AS (FROM ${logged_couriers})
SELECT id, 'payload' AS field_name, 'unreadable' AS problem FROM courier_log WHERE doc IS NULL
UNION ALL
SELECT id, field_name, CASE WHEN kind IS NULL THEN 'missing' WHEN kind = 'NULL' THEN 'null' ELSE 'bad_value' END
FROM (SELECT *, json_type(doc, field_name) AS kind
      FROM (SELECT id, doc, unnest(['_id', 'name']) AS field_name FROM courier_log WHERE doc IS NOT NULL))
WHERE kind IS DISTINCT FROM 'VARCHAR'
