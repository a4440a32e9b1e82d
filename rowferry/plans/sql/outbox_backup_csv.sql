SELECT id, table_name, operation, record_data, primary_key_value, created_at, published, published_at
FROM replication_queue
WHERE NOT published
