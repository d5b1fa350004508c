"""Reusable DataFrame operators: versions, frames, joins, quality checks."""
