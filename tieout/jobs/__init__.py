"""Runnable jobs. Each takes a session and ``data``, opens what it needs and returns a DataFrame.

``data`` is a folder of ``<table>.parquet`` entries, or a JSON file that names each table's source.
``sql/<job>.sql`` states a job's result independently, in DuckDB SQL; see :mod:`.cross_checks`.
"""
