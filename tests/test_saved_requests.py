"""Running all saved requests together gives what running each one alone gives."""

import pytest
from pyspark.sql import functions as F

from logslice.functions.text import like_bytes
from logslice.operators.slicing import SliceError, slice_log
from logslice.plans.requests import run_saved_slice_requests
from logslice.schema import RECORD_KEY
from logslice.sources.logs import read_table


def _opt(v):
    if v is None:
        return None
    v = v.strip()
    return v or None


def _run_alone(log, r):
    kw = {}
    if _opt(r["subscribe"]):
        kw["topics"] = r["subscribe"]
    if _opt(r["subscribe_pattern"]):
        kw["pattern"] = _opt(r["subscribe_pattern"])
    if _opt(r["assign"]):
        kw["assign"] = _opt(r["assign"])
    so, eo = _opt(r["starting_offsets"]), _opt(r["ending_offsets"])
    if so:
        kw["start_offsets"] = so.lower() if so.lower() in ("earliest", "latest") else so
    if eo:
        kw["end_offsets"] = eo.lower() if eo.lower() in ("earliest", "latest") else eo
    for src, dst in (("starting_time", "start_time"), ("ending_time", "end_time")):
        if _opt(r[src]):
            kw[dst] = _opt(r[src])
    if _opt(r["time_format"]):
        kw["time_format"] = _opt(r["time_format"])
    kw["tz"] = _opt(r["tz"]) or "UTC"
    if _opt(r["recent_num"]):
        kw["recent"] = int(_opt(r["recent_num"]))
    flag = _opt(r["fail_on_data_loss"])
    kw["fail_on_data_loss"] = flag is None or flag.lower() == "true"
    sliced = slice_log(log, dedupe=False, **kw)
    like = r["value_like"]
    flags = sliced.select(*RECORD_KEY, (like_bytes("value", like) if like else F.lit(False)).alias("m")).distinct()
    row = flags.agg(F.count("*").alias("n"), F.sum(F.col("m").cast("int")).alias("m")).first()
    return row["n"], (row["m"] or 0) if like else None


def test_all_requests_together_match_each_alone(spark, sf01):
    got = {r["request_id"]: r for r in run_saved_slice_requests(spark, sf01, tz="UTC").collect()}
    requests = read_table(spark, sf01, "slice_requests").orderBy("request_id").collect()
    log = read_table(spark, sf01, "records")
    checked = 0
    for r in requests:
        if r["request_id"] not in got:
            continue
        mine = got[r["request_id"]]
        if mine["status"] == "ok":
            assert (mine["records"], mine["matches"]) == _run_alone(log, r), r["request_id"]
        else:
            with pytest.raises(SliceError):
                _run_alone(log, r)
        checked += 1
    assert checked == 67
