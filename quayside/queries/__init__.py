"""Entry points that take ``(spark, snapshot_dir)`` and run each job or report against a system snapshot.

The ``*_sql`` modules provide independent reference implementations in DuckDB SQL, and the tests compare the results.
"""
