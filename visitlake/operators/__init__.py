"""Reusable DataFrame operators: lookups, deduplication and per-patient sequences."""
