SELECT 'users' AS table_name, CAST(id AS VARCHAR) AS row_key, 'users_changes' AS topic, 'UPDATE' AS operation,
       coalesce(version, 1) AS version
FROM app_users
UNION ALL
SELECT 'orders', CAST(id AS VARCHAR), 'orders_changes', 'UPDATE', coalesce(version, 1)
FROM app_orders
UNION ALL
SELECT 'order_items', order_id || ':' || item_id, 'order_items_changes', 'UPDATE', coalesce(version, 1)
FROM app_order_items
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'products_changes_periodic',
       CASE WHEN deleted_at IS NULL THEN 'UPDATE' ELSE 'DELETE' END, coalesce(version, 1)
FROM app_products
