"""Reusable DataFrame operators: joins, ids, deduplication and graph iterations."""
