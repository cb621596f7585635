"""Job definitions, one module per subject area.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables, models or
checkpoints also take ``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
A module's companion ``<module>_sql.py`` defines the expected results in plain DuckDB SQL for the tests.
"""
