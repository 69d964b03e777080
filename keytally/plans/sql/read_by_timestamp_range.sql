-- plant.sensors between two time lookups: per partition, offsets from the first
-- at or after 2026-02-05 to the first at or after 2026-02-06 (exclusive).
WITH msgs AS (
  SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM topic_messages
  WHERE topic = 'plant.sensors'
), bounds AS (
  SELECT "partition",
         min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-02-05 00:00:00+00') AS s,
         coalesce(min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-02-06 00:00:00+00'),
                  max("offset") + 1) AS e
  FROM msgs GROUP BY "partition"
)
SELECT m."partition", m."offset", m."timestamp", m.key, m.value
FROM msgs m JOIN bounds b ON b."partition" = m."partition"
WHERE b.s IS NOT NULL AND m."offset" >= b.s AND m."offset" < b.e
