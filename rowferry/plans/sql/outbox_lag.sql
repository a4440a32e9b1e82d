SELECT count(*) AS pending_count,
       (epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch_us(max(created_at))) / 1e6 AS newest_lag_seconds,
       (epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch_us(min(created_at))) / 1e6 AS oldest_lag_seconds
FROM replication_queue
WHERE NOT published
