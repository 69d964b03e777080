-- Per topic and UTC day: keys active that day and keys first seen that day.
WITH k AS (
  SELECT topic, key, CAST(("timestamp" AT TIME ZONE 'UTC') AS DATE) AS day
  FROM topic_messages WHERE key IS NOT NULL
), active AS (
  SELECT topic, day, count(DISTINCT key) AS active_keys FROM k GROUP BY topic, day
), first AS (
  SELECT topic, first_day AS day, count(*) AS new_keys
  FROM (SELECT topic, key, min(day) AS first_day FROM k GROUP BY topic, key)
  GROUP BY topic, first_day
)
SELECT a.topic, a.day, a.active_keys, coalesce(f.new_keys, 0) AS new_keys
FROM active a LEFT JOIN first f ON f.topic = a.topic AND f.day = a.day
