"""Catalogue cleaning queries and audits of the changes they make."""
