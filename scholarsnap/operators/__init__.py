"""DataFrame operators: nested-record edits, joins, deduplication, skew."""
