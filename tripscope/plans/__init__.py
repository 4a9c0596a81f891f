"""Composed plans: the diagnostics graph and the runnable jobs."""
