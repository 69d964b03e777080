"""Decoding messages into typed records, validating them, and encoding them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.payload import (payload_error, time_text, parse_payload,
                                        utf8_text)
from keytally.schemas import (PAYLOAD_TIME_FORMAT, PAYLOAD_TIME_FIELD,
                              PAYLOAD_VALUE_FIELD, POSITION, RECORD_COLUMNS)
from keytally.sources.archive import dedupe_messages

DECODED_COLUMNS = RECORD_COLUMNS + ["error"]


def decode_records(messages: DataFrame, on_invalid: str = "label",
                   dedupe: bool = True, keep_invalid: bool = False) -> DataFrame:
    """Decode messages into records ``topic, partition, offset, arrival_ts,
    key, ts, val, error``.

    ``key`` is the message key as text (null stays null); ``ts`` is the
    payload ``TIMESTAMP`` verbatim and ``val`` its integer; both are null when
    ``error`` is set.  The payload key plays no part.

    ``on_invalid="label"`` keeps every message and labels the invalid ones;
    ``"fail"`` makes the query fail on the first invalid payload, whichever
    columns the caller goes on to use (the guard is a filter, which column
    pruning cannot remove), and drops the error column.

    ``dedupe`` collapses archive copies of one position.  It runs after the
    parse, so the shuffle carries the narrow typed record, not the payload.

    ``keep_invalid`` adds ``raw_key`` and ``raw_value``, the message's own bytes
    where it is invalid and null where it is not.
    """
    if on_invalid not in ("label", "fail"):
        raise ValueError("on_invalid must be 'label' or 'fail'")
    decoded = (with_parsed_payload(messages)
               .withColumn("error", payload_error(F.col("value"), F.col("_p")))
               .select(
                   "topic", "partition", "offset",
                   F.col("timestamp").alias("arrival_ts"),
                   utf8_text(F.col("key")).alias("key"),
                   F.when(F.col("error").isNull(), time_text(F.col("value"), F.col("_p"))).alias("ts"),
                   F.when(F.col("error").isNull(), F.col("_p")[PAYLOAD_VALUE_FIELD]).alias("val"),
                   "error", *[F.when(F.col("error").isNotNull(), F.col(c)).alias(f"raw_{c}")
                              for c in ("key", "value") if keep_invalid]))
    if on_invalid == "fail":
        decoded = fail_on_invalid(decoded).drop("error")
    if dedupe:
        decoded = dedupe_messages(decoded, POSITION)
    return decoded


def with_parsed_payload(messages: DataFrame, with_key: bool = False) -> DataFrame:
    """Add the parsed payload as ``_p``, parsed exactly once per message.

    The parse sits in a one-element ``explode``: a filter on anything derived
    from ``_p`` (validity, the strict-mode guard) cannot be pushed below a
    generator, so the optimizer never copies the JSON parse into the filter.
    """
    return messages.withColumn(
        "_p", F.explode(F.array(parse_payload(F.col("value"), with_key=with_key))))


def fail_on_invalid(decoded: DataFrame) -> DataFrame:
    """Raise on the first record whose ``error`` is set."""
    guard = F.when(
        F.col("error").isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(
            F.lit("payload breaks the record contract ("), F.col("error"),
            F.lit(") at topic "), F.coalesce(F.col("topic"), F.lit("?")),
            F.lit(" partition "), F.col("partition").cast("string"),
            F.lit(" offset "), F.col("offset").cast("string"))).cast("boolean"))
    return decoded.filter(guard)


def valid_records(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records whose payload keeps the contract, without the error column."""
    return (decode_records(messages, dedupe=dedupe)
            .filter(F.col("error").isNull())
            .select(*RECORD_COLUMNS))


def invalid_messages(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Messages whose payload breaks the contract, raw bytes kept, with the label.

    Together with ``valid_records`` this covers every message exactly once.
    """
    labelled = with_parsed_payload(messages).select(
        "topic", "partition", "offset", "timestamp", "key", "value",
        payload_error(F.col("value"), F.col("_p")).alias("error"))
    bad = labelled.filter(F.col("error").isNotNull())
    return dedupe_messages(bad, POSITION) if dedupe else bad


def encode_records(records: DataFrame) -> DataFrame:
    """Turn records into keyed JSON messages in the producer's payload form.

    The value holds exactly ``TIMESTAMP`` (the record's ts), ``val`` and
    ``key`` (JSON null for a null key); the message key is the key's UTF-8
    bytes.  Topic, partition, offset and arrival time pass through, because no
    broker assigns them when the messages are written to files.
    """
    payload = F.to_json(
        F.struct(F.col("ts").alias(PAYLOAD_TIME_FIELD),
                 F.col("val").alias(PAYLOAD_VALUE_FIELD),
                 F.col("key").alias("key")),
        {"ignoreNullFields": "false"})
    return records.select(
        "topic", "partition", "offset",
        F.col("arrival_ts").alias("timestamp"),
        F.col("key").cast("binary").alias("key"),
        payload.cast("binary").alias("value"))


def records_from_times(df: DataFrame, key, time, val, partition=None, offset=None) -> DataFrame:
    """Build records from any table: a key, a time and an integer value.

    ``ts`` is the time written as the producer writes it, and ``arrival_ts``
    the time itself; ``partition`` and ``offset`` default to 0 and nothing.
    """
    return df.select(
        key.cast("string").alias("key"),
        F.date_format(time, PAYLOAD_TIME_FORMAT).alias("ts"),
        val.cast("bigint").alias("val"),
        time.cast("timestamp").alias("arrival_ts"),
        (partition if partition is not None else F.lit(0)).cast("int").alias("partition"),
        (offset if offset is not None else F.lit(None)).cast("bigint").alias("offset"))
