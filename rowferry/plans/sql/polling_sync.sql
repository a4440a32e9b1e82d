SELECT id,
       'products_changes_periodic' AS topic,
       CAST(id AS VARCHAR) AS msg_key,
       'contour_a' AS contour,
       CASE WHEN deleted_at IS NULL THEN 'UPDATE' ELSE 'DELETE' END AS operation,
       version, updated_at, price,
       max(updated_at) OVER () AS next_cursor
FROM app_products
WHERE updated_at > coalesce((SELECT last_sync_timestamp FROM sync_state WHERE table_name = 'products'),
                            TIMESTAMPTZ '1970-01-01 00:00:00+00')
