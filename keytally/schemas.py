"""The DataFrame shapes the operators exchange.

messages   what a topic holds: key and value bytes plus their position.
records    decoded messages: key text, payload time text, integer value.
summaries  one row per key and window with counts and ordered lists.
"""

from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

# Column order of an archived message as reports return it.
MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value"]

# Where a message sits in its topic; archived copies share a position.
POSITION = ["topic", "partition", "offset"]

RECORD_COLUMNS = ["topic", "partition", "offset", "arrival_ts", "key", "ts", "val"]

# Field names of the input payload, as the producer writes them.
PAYLOAD_TIME_FIELD = "TIMESTAMP"
PAYLOAD_VALUE_FIELD = "val"
PAYLOAD_KEY_FIELD = "key"

# Text form of the payload time, and of the window label in a summary.
PAYLOAD_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
PAYLOAD_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
SUMMARY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SUMMARY_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Error labels of a payload that breaks the contract, in order of precedence.
EMPTY = "empty"
MALFORMED = "malformed"
MISSING_VAL = "missing_val"
MISSING_TS = "missing_ts"
ERROR_LABELS = [EMPTY, MALFORMED, MISSING_VAL, MISSING_TS]

SUMMARY_METRICS = ["count", "sum", "mean", "ts", "vals"]
