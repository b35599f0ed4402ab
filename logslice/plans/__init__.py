"""Ready-made jobs over a folder of log tables.

Each job takes ``(spark, tables_dir)`` plus keyword parameters with sensible defaults,
reads the tables it needs from ``tables_dir`` (``records``, ``offset_snapshots``,
``bookmarks``, ``topics``, ``slice_requests``, ``fetch_dump``) and returns a DataFrame.
They are thin compositions of the operators in :mod:`logslice.operators`.
"""
