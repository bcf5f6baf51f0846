"""Built-in jobs. Each takes ``(spark, data_dir)``, reads its input tables from ``data_dir`` and returns a DataFrame.

Jobs that write files also take an ``output`` folder, which defaults to a new folder under
``spark.checkpoint.dir``. The ``*_SQL`` constant next to a job is an independent reference query in
DuckDB SQL over the same tables; the tests compare the two results.
"""
