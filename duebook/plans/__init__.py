"""Compose operators into plans that define table dependencies and which tables are materialized."""
