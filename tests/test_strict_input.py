"""Malformed user input: each row gets its own result, and none fails the others. All rows are made up."""

import json

import pytest
from pyspark.sql import functions as F

from logslice.functions.offsets_json import offsets_map
from logslice.functions.times import is_time_pattern
from logslice.operators.archive import upsert_into_archive
from logslice.operators.live import live_read_bounds
from logslice.operators.requests import OPTION_COLUMNS, run_requests, validate_requests
from logslice.schema import RECORD_KEY
from logslice.session import new_work_dir
from logslice.sources.logs import read_archive, read_log, write_log
from tests.helpers import make_log


def _requests(spark, *rows):
    schema = "request_id long, " + ", ".join(f"{c} string" for c in OPTION_COLUMNS)
    return spark.createDataFrame([(k, *(row.get(c) for c in OPTION_COLUMNS)) for k, row in enumerate(rows)], schema)


@pytest.mark.parametrize(
    ("text", "usable"),
    [
        ('{"a":{"0":5}}', True),
        ('\n { "a" : {"0" : 5} }\t\n', True),
        ("{}", True),
        ('{"a":{"0":5}} xyz', False),
        ('{"a":{"0":5}}] {}', False),
        ('{"a":{"0":5}}} {', False),
        ('{"a":{"0":5}},{"b":{"0":1}}', False),
        ("{'a':{'0':5}}", False),
        ('{"a":{"0":', False),
        ("[1]", False),
        (None, False),
    ],
)
def test_offsets_are_one_whole_object(spark, text, usable):
    row = spark.createDataFrame([(text,)], "t string").select(offsets_map("t").alias("m")).first()
    assert (row["m"] is not None) == usable


def test_unknown_time_patterns_do_not_fail_other_rows(spark):
    formats = {"yyyy-MM-dd": True, "yyyyMMdd HHmmss S": True, "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX": True, "foo bar": False, "YYYY-MM-dd": False, "ddd": False, "yyyy'x": False, "yyyy[MM": False}
    df = spark.createDataFrame([(f,) for f in formats], "f string")
    assert {r["f"]: r["ok"] for r in df.select("f", is_time_pattern(F.col("f")).alias("ok")).collect()} == formats
    rows = [{"subscribe": "t", "starting_time": "2024-01-01", "time_format": f} for f in ("yyyy-MM-dd", "foo bar", "YYYY-MM-dd")]
    assert [r["problem"] for r in validate_requests(_requests(spark, *rows), "UTC").orderBy("request_id").collect()] == [None, "time", "time"]


def test_a_broken_topic_pattern_fails_its_own_request_only(spark):
    log = make_log(spark, [("t", 0, o, o, "x") for o in range(5)])
    out = run_requests(_requests(spark, {"subscribe_pattern": "a["}, {"subscribe_pattern": "t.*"}), log, "UTC")
    assert [(r["status"], r["records"]) for r in out.orderBy("request_id").collect()] == [("bad_pattern", 0), ("ok", 5)]


def test_live_bounds_follow_the_order_of_options(spark):
    snapshots = spark.createDataFrame([(1, 0, "t", 0, 2, 50), (2, 5, "t", 0, 10, 100), (2, 5, "t", 1, 95, 100)], "snapshot_id long, at int, topic string, partition int, begin_offset long, end_offset long")
    snapshots = snapshots.withColumn("taken_at", F.timestamp_seconds("at"))
    time = {"starting_time": "19700102", "ending_time": "19700103", "time_format": "yyyyMMdd"}
    offsets = {"starting_offsets": '{"t":{"0":1,"1":2}}'}
    rows = [{"subscribe": "t"}, {"subscribe": "t"} | offsets, {"subscribe": "t"} | offsets | time, {"subscribe": " t "} | time | {"recent_num": "20"}, {"subscribe": "none", "recent_num": "1"}, {"subscribe": ""}]
    got = [tuple(r)[1:] for r in live_read_bounds(_requests(spark, *rows), snapshots, "UTC").orderBy("request_id").collect()]
    day = 86_400_000
    assert got == [
        ("earliest", None, "latest", None),
        (offsets["starting_offsets"], None, "latest", None),
        (None, day, None, 2 * day),
        (json.dumps({"t": {"0": 80, "1": 95}}, separators=(",", ":")), None, "latest", None),
        ("{}", None, "latest", None),
    ]


def test_merging_a_batch_twice_keeps_one_row_per_record(spark):
    path = new_work_dir(spark, "test-upsert")
    write_log(make_log(spark, [("t", 0, o, o, "old") for o in range(10)]), path)
    batch = make_log(spark, [("t", 0, o, o, "new") for o in (8, 9, 10, 10, 11)])
    upsert_into_archive(spark, path, batch)
    upsert_into_archive(spark, path, batch)
    rows = read_archive(spark, path).select(*RECORD_KEY, "value").collect()
    assert sorted((r["offset"], bytes(r["value"])) for r in rows) == [(o, b"old" if o < 10 else b"new") for o in range(12)]


def test_read_log_projects_onto_the_log_schema(spark):
    path = new_work_dir(spark, "test-read")
    log = make_log(spark, [("t", 0, o, o, str(o)) for o in range(3)])
    log.withColumn("extra", F.lit(1)).write.parquet(path)
    assert read_log(spark, path).columns == log.columns
    assert sorted(map(str, read_log(spark, path).collect())) == sorted(map(str, log.collect()))
