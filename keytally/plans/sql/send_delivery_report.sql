-- Per topic and hour of each record's first send: records, attempts, retried,
-- acknowledged and failed records, and timed-out attempts.
WITH rec AS (
  SELECT producer_id, record_seq, topic,
         date_trunc('hour', min(sent_at) AT TIME ZONE 'UTC') AS hour_start,
         count(*) AS attempts, bool_or(outcome = 'acked') AS acked,
         count(*) FILTER (WHERE outcome = 'timeout') AS timeouts
  FROM send_attempts GROUP BY producer_id, record_seq, topic
)
SELECT topic, hour_start, count(*) AS records, sum(attempts) AS attempts,
       count(*) FILTER (WHERE attempts > 1) AS retried,
       count(*) FILTER (WHERE acked) AS acked, count(*) FILTER (WHERE NOT acked) AS failed,
       sum(timeouts) AS timeouts
FROM rec GROUP BY topic, hour_start
