WITH flagged AS (
    SELECT m.topic, m.partition_no, msg_offset, msg_time,
           msg_time < TIMESTAMPTZ '2024-01-24 00:00:00+00' AS expired,
           (msg_offset >= a.next_offset) IS NOT false AS unread_by_a,
           (msg_offset >= b.next_offset) IS NOT false AS unread_by_b
    FROM topic_messages m
    LEFT JOIN consumer_offsets a
           ON a.consumer_group = 'contour_a' AND a.topic = m.topic AND a.partition_no = m.partition_no
    LEFT JOIN consumer_offsets b
           ON b.consumer_group = 'contour_b' AND b.topic = m.topic AND b.partition_no = m.partition_no
)
SELECT topic, partition_no,
       count(*) FILTER (WHERE expired) AS expired_count,
       count(*) FILTER (WHERE NOT expired) AS kept_count,
       min(msg_offset) FILTER (WHERE NOT expired) AS first_kept_offset,
       count(*) FILTER (WHERE expired AND unread_by_a) AS lost_by_a,
       count(*) FILTER (WHERE expired AND unread_by_b) AS lost_by_b,
       min(msg_time) FILTER (WHERE NOT expired AND (unread_by_a OR unread_by_b)) + INTERVAL 168 HOUR AS next_loss_at
FROM flagged
GROUP BY topic, partition_no
