"""Table-agnostic DataFrame operators: keys, joins, shares, crosstabs, statistics."""
