SELECT 'replication_queue' AS service_table,
       count(*) AS row_count,
       CAST(coalesce(sum(strlen(record_data)), 0) AS BIGINT) AS payload_bytes
FROM replication_queue
UNION ALL
SELECT 'processed_events', count(*), CAST(coalesce(sum(strlen(event_id)), 0) AS BIGINT)
FROM processed_events
