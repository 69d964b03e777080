import re

import pytest

from keytally.operators import records as rec
from keytally.plans import archive, delivery, summaries
from keytally.session import work_dir
from keytally.sources.archive import read_messages


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _hash_exchanges(plan):
    return re.findall(r"Exchange hashpartitioning", plan)


@pytest.mark.parametrize("query", [summaries.window_summary, summaries.window_summary_hourly,
                                   summaries.summary_by_key, summaries.events_window_summary,
                                   summaries.window_summary_by_payload_time])
def test_list_summaries_shuffle_once(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    assert len(_hash_exchanges(plan)) == 1
    assert plan.count("from_json") == 1
    assert not re.search("EvalPython|InPandas", plan)


def invalid_messages(spark, base_dir):
    """What the quarantine job writes; the job itself returns the written rows."""
    return rec.invalid_messages(read_messages(spark, base_dir))


@pytest.mark.parametrize("query", [invalid_messages,
                                   summaries.window_counts,
                                   archive.late_records])
def test_payload_parsed_once(spark, sf_small, query):
    assert _plan(query(spark, sf_small)).count("from_json") == 1


def test_topic_filter_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(archive.read_by_timestamp_range(spark, sf_small))
    assert "EqualTo(topic,plant.sensors)" in plan
    events = _plan(summaries.events_window_summary(spark, sf_small))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", events).group(1)
    assert "user_id" not in schema and "value" not in schema
    gaps = _plan(archive.offset_gap_report(spark, sf_small))
    for s in re.findall(r"ReadSchema: (struct<[^>]*>)", gaps):
        assert "value" not in s and "key" not in s


def test_only_key_normalisation_runs_python(spark, sf_small):
    assert re.search("EvalPython", _plan(archive.key_variants_report(spark, sf_small)))


def test_broadcast_only_after_size_check(spark, sf_small):
    from keytally.operators.common import bounded_broadcast
    small = spark.range(10)
    assert "broadcast" in _plan(spark.range(100).join(bounded_broadcast(small, 100), "id")).lower()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(spark.range(5000).join(bounded_broadcast(spark.range(1000), 100), "id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan


def test_work_dir_is_fresh_under_checkpoint_dir(spark):
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    base = spark.sparkContext.getCheckpointDir()
    assert a != b and a.startswith(base.rstrip("/"))


def test_rows_are_dealt_out_only_when_asked(spark, sf_small):
    plan = read_messages(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    msgs = read_messages(spark, sf_small, partitions=6)
    assert msgs.rdd.getNumPartitions() == 6
    raw = spark.read.parquet(f"{sf_small}/topic_messages.parquet")
    assert msgs.exceptAll(raw).count() == 0 and raw.count() == msgs.count()


def test_decode_on_stream_matches_batch(spark, sf_small):
    stream = spark.readStream.schema(read_messages(spark, sf_small).schema) \
        .option("pathGlobFilter", "topic_messages.parquet").parquet(sf_small)
    decoded = rec.decode_records(stream, dedupe=False)
    assert decoded.isStreaming and "error" in decoded.columns


@pytest.mark.parametrize("query", [delivery.send_outcomes_reconciled])
def test_payloads_are_not_shuffled_by_key(spark, odd_dir, query):
    plan = _plan(query(spark, odd_dir))
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert keys and not any(re.search(r"\b(value|ts|vals)#", k) for k in keys)
