"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds a snapshot (see ``Snapshot``) and an archive of its feed (see ``Feed``). A query
that needs stored tables replays the archive into a new lake in scratch storage and reads its result
from there. The ``*_SQL`` constant next to each query is the equivalent DuckDB SQL, written against
views named after the Parquet tables; the tests compare the two results.
"""
