"""Predefined queries over a data folder, with one package per subject area.

Every query is a function ``(spark, data_dir) -> DataFrame`` that reads the Parquet tables of
:data:`barframe.schemas.INPUT_SCHEMAS`. Queries that write data use a new folder under
``spark.checkpoint.dir``; call the jobs in :mod:`barframe.plans` and :mod:`barframe.streaming` to
choose the output location yourself.

Where a query can be expressed in SQL, it has a ``.sql`` file of the same name alongside it. This is
a reference implementation in DuckDB's dialect, not tuned for scale, that the tests compare against.
"""
