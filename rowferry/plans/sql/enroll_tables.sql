WITH stored AS (
    SELECT 'users' AS table_name, CAST(id AS VARCHAR) AS row_key, version, updated_at, updated_by FROM app_users
    UNION ALL SELECT 'orders', CAST(id AS VARCHAR), version, updated_at, updated_by FROM app_orders
    UNION ALL SELECT 'order_items', order_id || ':' || item_id, version, updated_at, updated_by FROM app_order_items
    UNION ALL SELECT 'products', CAST(id AS VARCHAR), version, updated_at, updated_by FROM app_products
    UNION ALL SELECT 'customer', CAST(c_custkey AS VARCHAR), NULL, NULL, NULL FROM customer
)
SELECT table_name, row_key,
       coalesce(s.version, 1) AS version,
       coalesce(s.updated_at, TIMESTAMPTZ '2024-01-31 00:00:00+00') AS updated_at,
       updated_by,
       s.version IS NULL OR s.updated_at IS NULL AS backfilled
FROM stored s
