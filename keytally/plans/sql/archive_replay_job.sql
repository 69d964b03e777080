-- meter.readings replayed once per message, bytes unchanged.
SELECT DISTINCT "partition", "offset", "timestamp", key, value
FROM topic_messages
WHERE topic = 'meter.readings'
