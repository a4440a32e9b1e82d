SELECT table_name,
       count(*) AS event_count,
       min(created_at) AS first_event,
       max(created_at) AS last_event,
       (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1e6 / count(*) AS avg_seconds_per_event
FROM replication_queue
WHERE created_at > TIMESTAMPTZ '2024-01-30 00:00:00+00'
GROUP BY table_name
