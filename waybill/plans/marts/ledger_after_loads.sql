-- The monthly ledger once couriers and deliveries are loaded.
WITH facts AS (FROM ${load_deliveries}), couriers AS (FROM ${load_couriers})
SELECT * FROM ${ledger_of_facts}
