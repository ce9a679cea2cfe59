"""Batch jobs. Each takes a ``SparkSession`` and a :class:`~tuneloom.config.Config`.

Jobs share state only through the outputs they write under the configured ``output_dir``.
Rerunning a job overwrites its outputs.
"""
