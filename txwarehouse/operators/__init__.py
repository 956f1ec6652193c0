"""Reusable DataFrame operators: cleaned feeds, keys, integrity checks,
ordered per-key scans, history and graph algorithms."""
