-- Per group, topic and partition: the latest distinct commit and the number of commits.
WITH c AS (SELECT DISTINCT * FROM consumer_commits),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY batch_id DESC, commit_ts DESC, end_offset DESC) AS r,
         count(*) OVER (PARTITION BY group_id, topic, "partition") AS commits
  FROM c
)
SELECT group_id, topic, "partition", batch_id, end_offset, commit_ts, commits
FROM ranked WHERE r = 1
