-- One row per message position; copies at a position are identical.
SELECT DISTINCT topic, "partition", "offset", "timestamp", timestamp_type, key, value
FROM topic_messages
