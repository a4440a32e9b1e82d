SELECT published_at,
       row_number() OVER (ORDER BY published_at) AS batch_no,
       count(*) AS row_count,
       min(id) AS first_id,
       max(id) AS last_id,
       (epoch_us(published_at) - epoch_us(min(created_at))) / 1e6 AS longest_wait_seconds,
       CAST(sum(count(*)) OVER (ORDER BY published_at) AS BIGINT) AS total_processed
FROM replication_queue
WHERE published_at IS NOT NULL
GROUP BY published_at
