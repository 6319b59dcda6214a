"""Runnable jobs over a folder of landed tables.

Every public function here takes ``(spark, tables_dir)`` plus keyword
parameters, reads the tables it needs from ``<tables_dir>/<name>.parquet`` and
returns a DataFrame. Jobs that store results (fact table, report tables,
views, sinks) write under the session's shared checkpoint folder.
"""
