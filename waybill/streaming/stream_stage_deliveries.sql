SELECT * EXCLUDE (id) FROM ${stage_deliveries}
