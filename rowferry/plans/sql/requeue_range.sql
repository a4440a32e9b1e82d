SELECT id, table_name,
       CASE WHEN id BETWEEN 1000 AND 2000 THEN false ELSE q.published END AS published,
       published_at,
       id BETWEEN 1000 AND 2000 AND q.published IS NOT false AS requeued
FROM replication_queue q
