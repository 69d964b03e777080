-- Per topic partition and UTC hour of broker time: messages, payload bytes and
-- the busiest minute (earliest on ties) with its messages; copies count once.
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp",
         coalesce(octet_length(value), 0) AS bytes
  FROM topic_messages
), per_minute AS (
  SELECT topic, "partition", date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') AS minute,
         count(*) AS n, sum(bytes) AS bytes
  FROM m GROUP BY ALL
)
SELECT topic, "partition", date_trunc('hour', minute) AS hour_start,
       sum(n) AS messages, CAST(sum(bytes) AS BIGINT) AS payload_bytes,
       arg_min(minute, (-n, minute)) AS busiest_minute,
       max(n) AS busiest_minute_messages
FROM per_minute GROUP BY topic, "partition", date_trunc('hour', minute)
