"""Derived features, splits and preprocessing."""
