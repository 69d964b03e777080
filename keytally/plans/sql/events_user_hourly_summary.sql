-- Per user and one-hour window of the events table: count, sum, mean and the
-- value and time lists in event_id order.
WITH r AS (
  SELECT CAST(user_id AS VARCHAR) AS key, event_id AS off, strftime(ts, '%Y-%m-%dT%H:%M:%S') AS t,
         TRY_CAST(json_extract(props, '$.k') AS BIGINT) AS val,
         make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS window_end
  FROM events
  WHERE ts IS NOT NULL AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
)
SELECT window_end, key, count(*) AS "count", CAST(sum(val) AS BIGINT) AS "sum",
       sum(val) / count(*) AS mean,
       list(t ORDER BY off, t, val) AS ts, list(val ORDER BY off, t, val) AS vals
FROM r GROUP BY window_end, key
