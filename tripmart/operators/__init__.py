"""DataFrame operators: landing filters, cleaning and flags, aggregates, joins, windows, sets."""
