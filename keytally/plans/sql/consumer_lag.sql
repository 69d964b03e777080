-- Per enabled job and partition of its input topic: committed offset, log end,
-- lag and the messages at or past the committed offset.
WITH pos AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
ranges AS (SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS log_end
           FROM pos GROUP BY ALL),
latest AS (
  SELECT group_id, topic, "partition", arg_max(end_offset, (batch_id, commit_ts, end_offset)) AS committed
  FROM consumer_commits GROUP BY ALL
),
jobs AS (SELECT job_id, app_name AS group_id, input_topic AS topic FROM stream_jobs WHERE enabled)
SELECT j.job_id, j.group_id, j.topic, r."partition", l.committed, r.log_end,
       r.log_end - coalesce(l.committed, r.first_offset) AS lag,
       (SELECT count(*) FROM pos p WHERE p.topic = r.topic AND p."partition" = r."partition"
          AND (l.committed IS NULL OR p."offset" >= l.committed)) AS behind
FROM jobs j JOIN ranges r ON r.topic = j.topic
LEFT JOIN latest l ON l.group_id = j.group_id AND l.topic = r.topic AND l."partition" = r."partition"
