"""Ingestion of raw sources from tables and CSV deliveries."""
