SELECT id, table_name, created_at, published, published_at
FROM replication_queue
WHERE (published AND published_at < TIMESTAMPTZ '2024-01-24 00:00:00+00') IS NOT true
