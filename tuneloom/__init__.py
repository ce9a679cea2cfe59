"""Clean, profile and classify labelled catalogues of audio tracks with Apache Spark."""

__version__ = "0.1.0"
