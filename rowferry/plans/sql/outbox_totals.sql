SELECT count(*) AS total_events,
       count(*) FILTER (WHERE published) AS published_events,
       count(*) FILTER (WHERE NOT published) AS unpublished_events,
       CAST(coalesce(sum(strlen(record_data)), 0) AS BIGINT) AS payload_bytes
FROM replication_queue
