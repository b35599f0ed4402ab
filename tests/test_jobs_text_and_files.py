"""Jobs whose text of invalid UTF-8 is left open, jobs that write folders, and request checks."""

import duckdb
import pytest
from pyspark.sql import functions as F

from logslice.plans import archive, offsets, reads, requests, slices
from logslice.plans.offsets import SCAN_TOPIC_TEXT_VALID_SQL
from logslice.plans.reads import DECODE_TEXT_VALID_SQL
from logslice.plans.slices import EXTRACT_TIME_WINDOW_VALID_SQL
from logslice.schema import LOG_COLUMNS
from logslice.session import new_work_dir
from logslice.sources.logs import read_archive, read_table, write_log
from tests.compare import assert_same, duck, spark_rows


def _valid_text_rows(df, text_cols):
    ok = F.lit(True)
    for c in text_cols:
        ok = ok & (F.col(c).isNull() | F.is_valid_utf8(F.col(c)))
    return df.where(ok)


@pytest.mark.parametrize(
    "job,sql,text_cols,key_count",
    [
        (reads.decode_text, DECODE_TEXT_VALID_SQL, ["key_text", "value_text"], "SELECT count(DISTINCT (topic, \"partition\", \"offset\")) FROM records"),
        (slices.extract_time_window, EXTRACT_TIME_WINDOW_VALID_SQL, ["text_value"], None),
        (offsets.scan_topic_text, SCAN_TOPIC_TEXT_VALID_SQL, ["text_value"], "SELECT count(DISTINCT \"offset\" || '/' || \"partition\") FROM records WHERE topic = 'audit.trail'"),
    ],
)
def test_text_jobs_keep_valid_text_exactly(spark, sf01, job, sql, text_cols, key_count):
    out = job(spark, sf01)
    assert_same(_valid_text_rows(out, text_cols), sf01, sql)
    if key_count:
        assert out.count() == duck(sf01, key_count)[1][0][0]
    assert out.count() == out.select("topic", "partition", "offset").distinct().count()


def test_invalid_utf8_values_match_python_decoding(spark, sf01):
    got = {(r["topic"], r["partition"], r["offset"]): r["n_bytes"] for r in reads.invalid_utf8_values(spark, sf01).collect()}
    want = {}
    for r in read_table(spark, sf01, "records").select("topic", "partition", "offset", "value").collect():
        v = r["value"]
        if v is None:
            continue
        try:
            bytes(v).decode("utf-8", errors="strict")
        except UnicodeDecodeError:
            want[(r["topic"], r["partition"], r["offset"])] = len(v)
    assert got == want


def test_decode_json_reads_fields_by_name(spark, sf01):
    out = reads.decode_json(spark, sf01)
    assert out.columns == ["partition", "offset", "id", "account", "amount", "amount_minor", "currency", "status", "at"]
    n_payments = duck(sf01, "SELECT count(DISTINCT (\"partition\", \"offset\")) FROM records WHERE topic = 'payments'")[1][0][0]
    assert out.count() == n_payments
    sample = duck(
        sf01,
        "SELECT \"partition\", \"offset\", json_extract_string(decode(value), '$.status') FROM records "
        "WHERE topic = 'payments' AND json_valid(try(decode(value))) AND json_type(decode(value), '$.status') = 'VARCHAR' LIMIT 200",
    )[1]
    got = {(r["partition"], r["offset"]): r["status"] for r in out.collect()}
    for p, o, status in sample:
        assert got[(p, o)] == status


def test_write_log_appends_and_keeps_rows(spark, sf01):
    target = new_work_dir(spark, "test-archive")
    out = archive.write_log(spark, sf01, target=target)
    assert_same(out, sf01, archive.WRITE_LOG_SQL)
    extra = read_table(spark, sf01, "records").limit(5).withColumn("topic", F.lit("extra.topic"))
    write_log(extra, target)
    again = read_archive(spark, target)
    assert again.where(F.col("topic") != "extra.topic").count() == out.count()
    assert again.where(F.col("topic") == "extra.topic").count() == 5
    assert again.columns == LOG_COLUMNS


EXPECTED_PROBLEMS = {
    1832: "selector",
    1845: "selector",
    1858: "selector",
    1871: "start_offsets",
    1884: "end_offsets",
    1897: "start_offsets",
    1910: "time_format",
    1923: "time",
    1936: "range",
    1949: "range",
    1962: "number",
    1975: "assign",
}


def test_validate_slice_requests(spark, sf01):
    got = {r["request_id"]: (r["valid"], r["problem"]) for r in requests.validate_slice_requests(spark, sf01, tz="UTC").collect()}
    assert len(got) == 79
    for rid, (valid, problem) in got.items():
        assert valid == (problem is None)
        assert problem == EXPECTED_PROBLEMS.get(rid), rid


def test_validate_more_request_shapes(spark):
    # Made-up requests covering checks the saved table does not reach.
    cols = ["request_id", "subscribe", "subscribe_pattern", "assign", "starting_offsets", "ending_offsets",
            "starting_time", "ending_time", "time_format", "tz", "recent_num", "multiply_factor",
            "max_size_per_partition", "fail_on_data_loss", "value_like"]
    def req(rid, **kw):
        return tuple([rid] + [kw.get(c) for c in cols[1:]])
    rows = [
        req(1, subscribe="a", starting_offsets="{bad json"),
        req(2, subscribe="a", ending_offsets='{"a":{"0":-2}}'),
        req(3, subscribe="a", fail_on_data_loss="maybe"),
        req(4, subscribe="a", fail_on_data_loss="TRUE", starting_offsets="EARLIEST"),
        req(5, assign='{"a":[0, "x"]}'),
        req(6, subscribe="a", starting_time="2025-03-09T00:00:00.000+01:00", time_format="yyyy-MM-dd'T'HH:mm:ss.SSSXXX", tz="UTC"),
        req(7, subscribe="a", max_size_per_partition="99999999999999999999"),
        req(8, subscribe="a", recent_num=" 0 "),
    ]
    df = spark.createDataFrame(rows, "request_id long, " + ", ".join(f"{c} string" for c in cols[1:]))
    from logslice.operators.requests import validate_requests

    got = {r["request_id"]: r["problem"] for r in validate_requests(df, "UTC").collect()}
    assert got == {1: "offsets_json", 2: "end_offsets", 3: "loss_flag", 4: None, 5: "assign", 6: None, 7: "number", 8: None}


def test_duck_helper_rows_are_comparable(spark, sf01):
    cols, rows = duck(sf01, "SELECT 1 AS x")
    assert cols == ["x"] and rows == [(1,)]
    assert spark_rows(spark.range(1).select(F.lit(1).alias("x"))) == [(1,)]
    duckdb.sql("SELECT 1").fetchall()
