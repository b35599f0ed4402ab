"""The physical plans keep payloads out of shuffles, push offset ranges into the scan and
run no Python."""

from logslice.plans import adhoc, offsets, reads, slices
from logslice.operators.slicing import slice_log
from logslice.sources.logs import read_table


def plan_text(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_pushes_ranges_and_shuffles_keys_only(spark, sf01):
    plan = plan_text(adhoc.count_in_time_window(spark, sf01))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(offset" in plan and "EqualTo(topic,web.clicks)" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("timestamp" not in line and "key:" not in line for line in schemas)


def test_bounds_pass_reads_no_payload(spark, sf01):
    plan = plan_text(offsets.slice_ranges(spark, sf01))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("value" not in line and "key:" not in line for line in schemas)


def test_counting_shuffles_flags_not_payloads(spark, sf01):
    plan = plan_text(reads.count_matches(spark, sf01))
    blocks = plan.split("\n\n")
    exchanges = [b for b in blocks if ") Exchange" in b]
    assert exchanges
    for b in exchanges:
        inputs = [line for line in b.splitlines() if line.startswith("Input")]
        assert all("value" not in line for line in inputs)


def test_sql_over_slice_shuffles_keys_only(spark, sf01):
    blocks = plan_text(slices.sql_over_slice(spark, sf01)).split("\n\n")
    inputs = [line for b in blocks if ") Exchange" in b for line in b.splitlines() if line.startswith("Input")]
    assert inputs and all(name not in line for line in inputs for name in ("headers", "value", "key#", "textValue"))


def test_no_python_in_any_slice(spark, sf01):
    for df in (
        slices.slice_time_interval(spark, sf01),
        slices.match_counts_by_partition(spark, sf01),
        slices.failed_payments_in_window(spark, sf01),
        offsets.chunked_scan(spark, sf01),
    ):
        plan = plan_text(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_chunked_scan_has_one_task_per_chunk(spark, sf01):
    df = offsets.chunked_scan(spark, sf01)
    n_chunks = offsets.chunks_by_factor(spark, sf01, factor=2).count()
    assert df.rdd.getNumPartitions() == n_chunks
    plan = plan_text(df)
    assert plan.count("Exchange") == 1 or "direct_shuffle_partition_id" in plan


def test_slice_filter_reaches_the_scan(spark, sf01):
    sliced = slice_log(read_table(spark, sf01, "records"), topics="alerts", recent=10)
    plan = plan_text(sliced)
    assert "LessThan(offset" in plan and "GreaterThanOrEqual(offset" in plan
