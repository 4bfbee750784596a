"""Named queries and jobs that compute results from a directory of source tables.

Every query takes ``(spark, data_dir, settings)``. Companion ``<topic>_sql`` modules provide
reference implementations in DuckDB SQL, which the tests compare with the Spark results.
"""
