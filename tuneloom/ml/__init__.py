"""Preprocessing, training and scoring with Spark MLlib. All training is data-parallel."""
