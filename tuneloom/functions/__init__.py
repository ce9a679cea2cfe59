"""Row-wise column expressions in native Spark SQL, with no Python UDFs.

Each function takes column names and returns a ``Column``. Functions applied to dozens of columns
are written as one SQL expression, so building them takes a single JVM call.
"""
