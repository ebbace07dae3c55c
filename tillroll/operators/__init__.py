"""DataFrame operators: cleansing, standardization, joins and aggregations."""
