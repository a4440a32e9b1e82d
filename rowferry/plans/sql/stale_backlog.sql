SELECT table_name, count(*) AS stale_count, min(created_at) AS oldest_event
FROM replication_queue
WHERE NOT published AND created_at < TIMESTAMPTZ '2024-01-30 23:00:00+00'
GROUP BY table_name
