SELECT * EXCLUDE (own, previous) FROM ${changed_versions}
