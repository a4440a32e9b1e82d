SELECT topic, partition_no, o.next_offset AS former_offset, min(msg_offset) AS next_offset
FROM consumer_offsets o
JOIN topic_messages USING (topic, partition_no)
WHERE consumer_group = 'contour_a' AND msg_time >= TIMESTAMPTZ '2024-01-24 00:00:00+00' AND msg_offset < o.next_offset
GROUP BY topic, partition_no, o.next_offset
