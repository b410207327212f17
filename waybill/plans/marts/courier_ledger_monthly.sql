WITH facts AS (FROM fct_deliveries), couriers AS (FROM dm_couriers)
SELECT * FROM ${ledger_of_facts}
