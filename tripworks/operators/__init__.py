"""Table operators that work on any schema: conformance, deduplication, joins, layout, skew."""
