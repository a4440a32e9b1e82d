SELECT table_name, operation,
       count(*) AS pending_count,
       min(created_at) AS oldest_event,
       max(created_at) AS newest_event,
       CAST(row_number() OVER (ORDER BY count(*) DESC, table_name, operation) AS INTEGER) AS rank_no
FROM replication_queue
WHERE NOT published
GROUP BY table_name, operation
