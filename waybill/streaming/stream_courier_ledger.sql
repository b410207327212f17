WITH taken AS (FROM ${parse_deliveries}), facts AS (FROM ${upserted_facts}), couriers AS (FROM dm_couriers)
SELECT * FROM ${ledger_of_facts}
