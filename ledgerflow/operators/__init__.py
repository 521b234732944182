"""Reusable DataFrame operators: lookups, rollups, windows and routing."""
