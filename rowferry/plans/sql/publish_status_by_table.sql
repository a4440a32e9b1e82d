SELECT table_name,
       count(*) AS total_events,
       count(*) FILTER (WHERE published) AS published_events,
       count(*) FILTER (WHERE NOT published) AS unpublished_events
FROM replication_queue
GROUP BY table_name
