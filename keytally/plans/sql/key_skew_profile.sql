-- Per topic and UTC day: messages, distinct keys, null keys and the busiest key.
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", CAST(("timestamp" AT TIME ZONE 'UTC') AS DATE) AS day, key
  FROM topic_messages
), per_key AS (
  SELECT topic, day, key, count(*) AS n FROM msgs GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, day ORDER BY n DESC, key) AS r
  FROM per_key WHERE key IS NOT NULL
)
SELECT p.topic, p.day, sum(p.n) AS messages, count(p.key) AS keys,
       coalesce(sum(p.n) FILTER (WHERE p.key IS NULL), 0) AS null_keys,
       CAST(any_value(t.key) AS VARCHAR) AS top_key, any_value(t.n) AS top_count,
       any_value(t.n) / sum(p.n) AS top_share
FROM per_key p LEFT JOIN ranked t ON t.topic = p.topic AND t.day = p.day AND t.r = 1
GROUP BY p.topic, p.day
