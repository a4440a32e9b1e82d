SELECT table_name,
       count(*) AS event_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, table_name) AS INTEGER) AS rank_no
FROM replication_queue
WHERE created_at > TIMESTAMPTZ '2024-01-30 23:00:00+00'
GROUP BY table_name
