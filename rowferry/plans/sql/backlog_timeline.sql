WITH ticks AS (
    SELECT table_name,
           unnest(generate_series(TIMESTAMPTZ '2024-01-21 00:10:00+00', TIMESTAMPTZ '2024-01-31 00:00:00+00',
                                  INTERVAL 10 MINUTE)) AS tick
    FROM (SELECT DISTINCT table_name FROM replication_queue)
)
SELECT tick, t.table_name,
       count(q.id) AS backlog,
       (epoch_us(tick) - epoch_us(min(q.created_at))) / 1e6 AS oldest_age_seconds
FROM ticks t
LEFT JOIN replication_queue q
       ON q.table_name = t.table_name
      AND q.created_at <= tick
      AND CASE WHEN NOT q.published THEN TIMESTAMPTZ 'infinity' ELSE q.published_at END > tick
GROUP BY tick, t.table_name
