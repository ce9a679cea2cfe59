"""Tests for the tuneloom library."""
