SELECT table_name, operation,
       count(*) AS event_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, table_name, operation) AS INTEGER) AS rank_no
FROM replication_queue
GROUP BY table_name, operation
