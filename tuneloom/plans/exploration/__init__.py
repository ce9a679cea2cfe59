"""Plots, searches and spot checks of the catalogue."""
