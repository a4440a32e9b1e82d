WITH per_group AS (
    SELECT topic, partition_no, msg_offset, msg_time,
           unnest((SELECT list(DISTINCT consumer_group) FROM consumer_offsets)) AS consumer_group
    FROM topic_messages
)
SELECT consumer_group, topic, partition_no, next_offset,
       max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (WHERE next_offset IS NULL OR msg_offset >= next_offset) AS lag_messages,
       min(msg_time) FILTER (WHERE next_offset IS NULL OR msg_offset >= next_offset) AS oldest_unread
FROM per_group
LEFT JOIN consumer_offsets USING (consumer_group, topic, partition_no)
GROUP BY consumer_group, topic, partition_no, next_offset
