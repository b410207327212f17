"""Load the raw logs into the detail store: the courier dimension and the delivery fact table."""
