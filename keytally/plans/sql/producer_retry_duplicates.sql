-- Messages in one partition with equal key and value bytes at different offsets.
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", key, value FROM topic_messages
  WHERE value IS NOT NULL AND octet_length(value) > 0
)
SELECT topic, "partition", CAST(key AS VARCHAR) AS key, value,
       count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset
FROM msgs GROUP BY topic, "partition", key, value
HAVING count(*) >= 2
