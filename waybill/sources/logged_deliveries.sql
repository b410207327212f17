-- Every row of the raw delivery log with its typed fields.
WITH payloads AS (SELECT * FROM ${log_payloads} WHERE log_name = 'deliveries')
SELECT * FROM ${delivery_fields}
