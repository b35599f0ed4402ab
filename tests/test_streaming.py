"""Streams over files: exactly-once archiving across a restart, running counts, start offsets."""

import pytest
from pyspark.sql import functions as F

from logslice.operators.audit import count_matches
from logslice.operators.checks import late_records
from logslice.plans import streams
from logslice.session import new_work_dir
from tests.helpers import make_log


def _log(spark, first: bool):
    # Made-up records; offsets 0-19 arrive first, 20-29 later, with some repeated rows.
    offs = range(0, 20) if first else range(20, 30)
    rows = [("s", o % 2, o, o, "an ERROR here" if o % 3 == 0 else "fine") for o in offs]
    rows += [rows[0], rows[1]]
    return make_log(spark, rows)


def _late_steps(spark):
    # Made-up records in three arrivals, each holding later offsets of its partitions.
    first = [("s", 0, o, o * 10, "a") for o in range(10)] + [("s", 1, o, 100 + o, "a") for o in range(5)]
    second = [("s", 0, o, o * 10, "b") for o in range(10, 20)]
    second[3] = ("s", 0, 13, 55, "b")  # late against the first arrival only
    second += [first[9], ("s", 2, 7, 3, "b"), ("s", 2, 8, 1, "b")]  # a re-sent copy; a new partition
    third = [("s", 1, 5, 90, "c"), ("s", 1, 6, 200, "c"), ("s", 1, 7, 150, "c"), ("s", 2, 9, 2, "c")]
    untimed = F.when(F.col("offset") == 16, F.lit(-1)).otherwise(F.col("timestampType"))
    return [make_log(spark, rows).withColumn("timestampType", untimed) for rows in (first, second, third)]


def test_streams_read_a_table_of_many_files(spark, data_root):
    source, tables = str(data_root / "sf0.001"), new_work_dir(spark, "test-folders")
    for name in ("records", "offset_snapshots", "bookmarks"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{tables}/{name}.parquet")
    for job in (streams.stream_log, streams.stream_count_matches, streams.stream_resume_from_bookmark, streams.stream_late_records):
        assert sorted(map(str, job(spark, tables).collect())) == sorted(map(str, job(spark, source).collect())) != []
