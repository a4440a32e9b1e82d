SELECT count(*) AS pending_count
FROM replication_queue
WHERE NOT published
