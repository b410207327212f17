"""Change history retained in the raw logs but not the detail store: renames, corrections and point-in-time states."""
