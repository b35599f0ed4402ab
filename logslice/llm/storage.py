"""Cut points between the stages of a job: written tables that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logslice.session import new_work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    The shuffle files behind the written table go as soon as it is complete, so a job of many
    stages holds the data of one stage at a time on disk.
    """
    return _write(df, new_work_dir(df.sparkSession, purpose), options)


def _write(df: DataFrame, path: str, options: dict[str, str]) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables of one run that go once the next ones are written."""

    def __init__(self) -> None:
        self._folders: list[tuple[DataFrame, str]] = []

    def saved(self, df: DataFrame, purpose: str, **options: str) -> DataFrame:
        path = new_work_dir(df.sparkSession, purpose)
        out = _write(df, path, options)
        self._folders.append((out, path))
        return out

    def drop(self, *tables: DataFrame) -> None:
        """Delete the files of tables that this object has written, by default all; nothing may read them later."""
        for k, (table, path) in reversed(list(enumerate(self._folders))):
            if not tables or any(table is t for t in tables):
                spark = table.sparkSession
                folder = spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
                del self._folders[k]


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
