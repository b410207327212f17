SELECT * FROM ${settlement_report} WHERE settlement_date IS NOT NULL
