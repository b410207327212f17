WITH landed_couriers AS (
    SELECT id, s.courier_id, courier_name
    FROM ${stage_couriers} s JOIN ${read_courier_feed} r USING (page_id, record_no)
),
couriers AS (SELECT courier_id, arg_min(courier_name, id) AS courier_name FROM landed_couriers GROUP BY courier_id),
payloads AS (SELECT id, object_value::JSON AS doc FROM ${stage_deliveries}),
accepted AS (
    FROM ${delivery_fields}
    QUALIFY coalesce(id < min(id) FILTER (
        courier_id IS NOT NULL AND courier_id NOT IN (SELECT courier_id FROM couriers)) OVER (), true)
),
facts AS (
    FROM accepted
    WHERE NOT EXISTS (FROM landed_couriers WHERE courier_id IS NULL OR courier_name IS NULL)
    QUALIFY bool_and(is_valid) OVER () AND row_number() OVER (PARTITION BY delivery_id ORDER BY id DESC) = 1
)
SELECT * FROM ${ledger_of_facts}
