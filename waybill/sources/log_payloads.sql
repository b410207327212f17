-- The rows of both raw logs, with the payload as a JSON object in doc, or null if it is unreadable.
WITH logs AS (
    SELECT 'couriers' AS log_name, id, object_value, update_ts FROM raw_couriers
    UNION ALL
    SELECT 'deliveries', id, object_value, update_ts FROM raw_deliveries
),
requoted AS (
    SELECT *, array_to_string(list_transform(
        regexp_extract_all(object_value, $$"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[^"']+|["']$$),
        lambda token: CASE WHEN token LIKE '''%''' THEN
            '"' || array_to_string(list_transform(
                regexp_extract_all(token[2:-2], $$\\.|"|[^"\\]+$$),
                lambda piece: CASE piece WHEN '"' THEN '\"' WHEN '\''' THEN '''' ELSE piece END
            ), '') || '"'
        ELSE token END
    ), '') AS text
    FROM logs
)
SELECT * EXCLUDE (text),
       CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text::JSON END END AS doc
FROM requoted
