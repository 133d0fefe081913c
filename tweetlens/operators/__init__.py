"""Reusable DataFrame -> DataFrame steps: counting, ranking, joins, sequences, line transforms."""
