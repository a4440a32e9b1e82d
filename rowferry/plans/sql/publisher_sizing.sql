WITH seconds AS (
    SELECT date_trunc('second', timezone('UTC', created_at)) AS second_start, count(*) AS changes
    FROM replication_queue
    WHERE created_at IS NOT NULL
    GROUP BY second_start
)
SELECT timezone('UTC', date_trunc('hour', second_start)) AS hour_start,
       CAST(sum(changes) AS BIGINT) AS event_count,
       max(changes) AS peak_per_second,
       timezone('UTC', first(second_start ORDER BY changes DESC, second_start)) AS peak_second,
       CASE WHEN max(changes) < 100 THEN 'low' WHEN max(changes) <= 500 THEN 'medium' ELSE 'high' END AS load_class,
       CASE WHEN max(changes) < 100 THEN 1 WHEN max(changes) <= 500 THEN 2 ELSE 5 END AS min_publishers
FROM seconds
GROUP BY hour_start
