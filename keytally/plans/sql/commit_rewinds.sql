-- Commits that move a group's position backwards.
WITH c AS (SELECT DISTINCT * FROM consumer_commits),
stepped AS (
  SELECT *, lag(end_offset) OVER (PARTITION BY group_id, topic, "partition"
                                  ORDER BY batch_id, commit_ts, end_offset) AS previous_end_offset
  FROM c
)
SELECT group_id, topic, "partition", batch_id, commit_ts, previous_end_offset, end_offset,
       previous_end_offset - end_offset AS rewound_by
FROM stepped WHERE end_offset < previous_end_offset
