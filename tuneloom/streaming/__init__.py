"""Structured Streaming versions of ingestion, scoring and monitoring.

Results do not depend on arrival order or batch boundaries, and late data is never dropped, so there
are no watermarks. Restarting a stream with the same output directory resumes it without data loss
or duplicates.
"""
