"""Readers for stored tables, raw archive members and match documents."""
