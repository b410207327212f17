WITH taken AS (FROM ${gated_deliveries} WHERE is_accepted QUALIFY bool_and(is_valid) OVER ())
SELECT * EXCLUDE (log_id) FROM ${upserted_facts}
