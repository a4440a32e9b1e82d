WITH changed AS (
    SELECT id,
           row_number() OVER (ORDER BY updated_at, version NULLS LAST, id) AS rank_no,
           updated_at, version,
           deleted_at IS NOT NULL AS soft_deleted
    FROM app_products
    WHERE updated_at > coalesce((SELECT last_sync_timestamp FROM sync_state WHERE table_name = 'products'),
                                TIMESTAMPTZ '1970-01-01 00:00:00+00')
)
SELECT *
FROM changed
WHERE updated_at <= (SELECT max(updated_at) FROM changed WHERE rank_no <= 1000)
