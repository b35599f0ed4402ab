"""Jobs over saved ad-hoc slice requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logslice.operators.live import live_read_bounds
from logslice.operators.requests import run_requests, validate_requests
from logslice.sources.logs import read_table


def validate_slice_requests(spark: SparkSession, tables_dir: str, tz: str | None = None) -> DataFrame:
    """Check each saved slice request's options and report its first problem.

    Times without a zone in their pattern and without a ``tz`` are read in ``tz`` (default:
    the session zone).
    """
    zone = tz or spark.conf.get("spark.sql.session.timeZone")
    return validate_requests(read_table(spark, tables_dir, "slice_requests"), zone)


def run_saved_slice_requests(spark: SparkSession, tables_dir: str, tz: str | None = None) -> DataFrame:
    """Run every valid saved slice request against the log and report its counts.

    Per valid request: ``status``, the number of selected ``partitions``, the
    ``read_tasks`` its factor or size would use, the ``records`` in its slice and the
    ``matches`` of its ``value_like`` pattern. All requests run together in one pass.
    """
    zone = tz or spark.conf.get("spark.sql.session.timeZone")
    return run_requests(read_table(spark, tables_dir, "slice_requests"), read_table(spark, tables_dir, "records"), zone)


def live_read_options(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """The start and end that a live read takes for each valid saved slice request."""
    return live_read_bounds(read_table(spark, tables_dir, "slice_requests"), read_table(spark, tables_dir, "offset_snapshots"), tz)
