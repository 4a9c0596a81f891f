"""Relational operators of the diagnostics, one module per analysis family."""
