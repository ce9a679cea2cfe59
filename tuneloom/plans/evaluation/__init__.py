"""Metrics and diagnostics of logged model runs."""
