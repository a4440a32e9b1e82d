SELECT id, table_name,
       (row_number() OVER (ORDER BY id) - 1) // 100 + 1 AS batch_no,
       true AS published,
       TIMESTAMPTZ '2024-01-31 00:00:00+00' AS published_at
FROM replication_queue q
WHERE NOT q.published
UNION ALL
SELECT id, table_name, NULL, published, published_at
FROM replication_queue
WHERE published IS NOT false
