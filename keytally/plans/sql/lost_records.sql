-- Records with no acknowledged attempt: first payload, attempts, times and last error.
SELECT producer_id, record_seq,
       arg_min(topic, attempt) AS topic, arg_min(key, attempt) AS key,
       arg_min(value, attempt) AS value, count(*) AS attempts,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       arg_max(error, attempt) AS last_error
FROM send_attempts GROUP BY producer_id, record_seq
HAVING NOT bool_or(outcome = 'acked')
