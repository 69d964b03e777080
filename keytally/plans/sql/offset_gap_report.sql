-- Per topic partition: offset range, distinct offsets held, missing offsets,
-- runs of missing offsets and rows stored beyond one per offset.
WITH pos AS (
  SELECT topic, "partition", "offset", count(*) AS copies
  FROM topic_messages GROUP BY ALL
), stepped AS (
  SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
  FROM pos
)
SELECT topic, "partition",
       min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS messages,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       count(*) FILTER (WHERE "offset" - prev > 1) AS gaps,
       CAST(sum(copies) - count(*) AS BIGINT) AS replayed_rows
FROM stepped GROUP BY topic, "partition"
