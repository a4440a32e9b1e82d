WITH outbox AS (
    SELECT created_at, (published AND created_at < TIMESTAMPTZ '2024-01-24 00:00:00+00') IS true AS expired
    FROM replication_queue
), ledger AS (
    SELECT processed_at, (processed_at < TIMESTAMPTZ '2024-01-01 00:00:00+00') IS true AS expired
    FROM processed_events
)
SELECT 'replication_queue' AS service_table,
       count(*) FILTER (WHERE expired) AS deleted_count,
       count(*) FILTER (WHERE NOT expired) AS kept_count,
       min(created_at) FILTER (WHERE NOT expired) AS oldest_kept
FROM outbox
UNION ALL
SELECT 'processed_events',
       count(*) FILTER (WHERE expired),
       count(*) FILTER (WHERE NOT expired),
       min(processed_at) FILTER (WHERE NOT expired)
FROM ledger
