-- Per group: batches, first and last batch time, mean and largest gap between
-- consecutive batches, and gaps over twice the trigger interval.
WITH b AS (
  SELECT group_id, batch_id, min(commit_ts) AS batch_ts FROM consumer_commits GROUP BY ALL
), g AS (
  SELECT *, (epoch_us(batch_ts) - epoch_us(lag(batch_ts) OVER (PARTITION BY group_id ORDER BY batch_id))) / 1e6 AS gap
  FROM b
)
SELECT g.group_id, j.job_id, j.interval_seconds, count(*) AS batches,
       min(batch_ts) AS first_commit, max(batch_ts) AS last_commit,
       avg(gap) AS mean_gap, max(gap) AS max_gap,
       count(*) FILTER (WHERE gap > 2 * j.interval_seconds) AS overruns
FROM g JOIN stream_jobs j ON j.app_name = g.group_id
GROUP BY g.group_id, j.job_id, j.interval_seconds
