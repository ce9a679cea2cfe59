"""Composable, storage-agnostic ``DataFrame -> DataFrame`` transformations."""
