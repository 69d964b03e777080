-- Per topic partition in offset order: messages whose broker time is earlier
-- than the previous message's, and the largest such drop in seconds.
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", timestamp_type FROM topic_messages
), stepped AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
  FROM msgs
)
SELECT topic, "partition", max(timestamp_type) AS timestamp_type, count(*) AS messages,
       count(*) FILTER (WHERE "timestamp" < prev) AS regressions,
       coalesce(max((epoch_us(prev) - epoch_us("timestamp")) / 1e6)
                FILTER (WHERE "timestamp" < prev), 0.0) AS max_drop_seconds
FROM stepped GROUP BY topic, "partition"
