"""Keyed change operators: net change capture, upserts, appends and versioned histories."""
