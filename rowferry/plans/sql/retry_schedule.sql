WITH latest AS (
    SELECT topic, partition_no, msg_offset, event_id, reason, attempt, failed_at,
           failed_at + to_seconds(CAST(least(30, pow(2, greatest(attempt, 1) - 1)) AS INTEGER)) AS due_at,
           event_id IN (SELECT event_id FROM processed_events) AS resolved
    FROM dead_letters
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no, msg_offset ORDER BY attempt DESC, failed_at DESC) = 1
)
SELECT topic, partition_no, msg_offset, event_id, reason, attempt, failed_at,
       CASE WHEN resolved THEN 'resolved'
            WHEN attempt >= 5 THEN 'exhausted'
            WHEN due_at <= TIMESTAMPTZ '2024-01-31 00:00:00+00' THEN 'due'
            ELSE 'waiting' END AS status,
       CASE WHEN resolved IS NOT true AND attempt < 5 THEN due_at END AS next_attempt_at
FROM latest
