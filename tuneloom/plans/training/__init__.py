"""Training and scoring of individual models."""
