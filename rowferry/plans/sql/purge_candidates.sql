SELECT 'replication_queue' AS service_table, count(*) AS expired_count
FROM replication_queue
WHERE published AND created_at < TIMESTAMPTZ '2024-01-24 00:00:00+00'
UNION ALL
SELECT 'processed_events', count(*)
FROM processed_events
WHERE processed_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
