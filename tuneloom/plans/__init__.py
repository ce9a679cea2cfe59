"""Predefined queries over a *data folder* of Parquet tables (see :mod:`.data_folder`).

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that write output also take
an ``output_dir``, which defaults to a scratch folder. Queries expressible in SQL have an equivalent
``<name>.sql`` file alongside them, and the tests check that both return the same result.
"""
