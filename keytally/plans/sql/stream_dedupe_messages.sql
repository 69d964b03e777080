-- The archive read as a stream with replayed copies dropped: one row per position.
SELECT DISTINCT topic, "partition", "offset", "timestamp", timestamp_type, key, value
FROM topic_messages
