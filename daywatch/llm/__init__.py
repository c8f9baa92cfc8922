"""Operators for preparing language-model training data: filters, joins, scoring, sharding and encoding."""
