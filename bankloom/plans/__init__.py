"""Predefined plans, each of which takes ``(spark, data_dir)`` and returns a DataFrame.

A plan runs a job or report against the raw tables in ``data_dir``. Dates and other options are
keyword arguments. Plans that write data accept ``output``, the parent directory for ``warehouse``
and ``landing``, which defaults to a new directory under ``spark.checkpoint.dir``.

``sql/<plan>.sql`` contains the equivalent DuckDB query and serves as an executable specification.
"""
