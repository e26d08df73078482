"""Reusable DataFrame operators: lookups, latest versions, graph loops, profiles."""
