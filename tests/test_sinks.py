import tempfile

import pytest

from keytally.sinks.messages import (as_messages, read_batches, write_batch,
                                     write_messages)


def test_a_replayed_batch_is_read_once(spark):
    out = tempfile.mkdtemp(prefix="batches-") + "/out"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    write_batch(df, out, 0)
    write_batch(df, out, 0)
    write_batch(df.limit(1), out, 1)
    rows = read_batches(spark, out)
    assert sorted((r.batch_id, r.n) for r in rows.collect()) == [(0, 1), (0, 2), (1, 1)]
    assert read_batches(spark, out, before=1).count() == 2
    assert read_batches(spark, out, after=0).count() == 1
    assert read_batches(spark, out + "-missing") is None


def test_rerun_of_finished_write_changes_nothing(spark):
    out = tempfile.mkdtemp(prefix="messages-") + "/msgs"
    df = as_messages(spark.createDataFrame([("k", "v"), (None, "w")], "key string, value string"),
                     topic="t")
    write_messages(df, out)
    write_messages(df, out)
    assert spark.read.parquet(out).count() == 2
    with pytest.raises(ValueError):
        write_messages(df)
