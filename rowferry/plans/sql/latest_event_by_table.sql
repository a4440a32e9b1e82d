SELECT table_name, id, operation, record_data, created_at
FROM replication_queue
QUALIFY id = max(id) OVER (PARTITION BY table_name)
