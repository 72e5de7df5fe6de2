"""Named jobs over a folder of tables.

Every job is a function ``job(spark, root) -> DataFrame`` that reads the tables
below ``root`` and returns its result without collecting it. Jobs that stage
files or run streams work in a fresh folder below the session's shared
checkpoint folder (see :mod:`windlass.session`). Where a job's result can be
stated in SQL, the module keeps that statement next to the job as a constant
ending in ``_SQL``; the tests run it on DuckDB over the same tables.
"""
