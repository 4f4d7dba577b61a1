"""DataFrame-to-DataFrame operators: ingestion, counts, windows, joins and keyed state."""
