"""End-to-end batch workflows over the raw tables in a data folder."""
