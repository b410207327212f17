SELECT * EXCLUDE (id, update_ts), id AS log_id, count(*) OVER copies AS log_rows
FROM ${parse_deliveries}
WINDOW copies AS (PARTITION BY delivery_id)
QUALIFY id = max(id) OVER copies
