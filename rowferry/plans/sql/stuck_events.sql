SELECT id,
       CAST(row_number() OVER (ORDER BY created_at, id) AS INTEGER) AS rank_no,
       table_name, operation, created_at,
       (epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch_us(created_at)) / 1e6 AS age_seconds
FROM replication_queue
WHERE NOT published AND created_at < TIMESTAMPTZ '2024-01-30 23:00:00+00'
QUALIFY rank_no <= 20
