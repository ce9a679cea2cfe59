"""Streaming queries over the tables in a data folder."""
