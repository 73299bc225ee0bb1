"""Built-in jobs over a directory of exported tables. Each takes ``(spark, data_dir)``.

Jobs that write data use a new directory under ``spark.checkpoint.dir``, then read back and return
their output. Each module has a companion ``_sql`` module with equivalent DuckDB queries.
"""
