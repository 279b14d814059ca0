"""Reusable operators: row scopes, same-day matching and aggregation helpers."""
