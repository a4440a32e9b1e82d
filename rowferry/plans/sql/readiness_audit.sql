WITH candidates(table_name, enrolled) AS (
    VALUES ('users', true), ('orders', true), ('order_items', true), ('products', true),
           ('customer', false), ('lineitem', false)
), keyed AS (
    SELECT 'users' AS table_name, id AS first_key, 0 AS second_key, version FROM app_users
    UNION ALL SELECT 'orders', id, 0, version FROM app_orders
    UNION ALL SELECT 'order_items', order_id, item_id, version FROM app_order_items
    UNION ALL SELECT 'products', id, 0, version FROM app_products
    UNION ALL SELECT 'customer', c_custkey, 0, NULL FROM customer
    UNION ALL SELECT 'lineitem', l_orderkey, l_linenumber, NULL FROM lineitem
), per_key AS (
    SELECT table_name,
           first_key IS NULL OR second_key IS NULL AS incomplete,
           count(*) AS holders,
           count(*) - count(version) AS unversioned
    FROM keyed
    GROUP BY table_name, first_key, second_key
), counted AS (
    SELECT table_name, enrolled,
           enrolled AS has_version, enrolled AS has_updated_at, enrolled AS has_updated_by,
           CAST(coalesce(sum(holders), 0) AS BIGINT) AS row_count,
           CAST(coalesce(sum(holders) FILTER (WHERE incomplete), 0) AS BIGINT) AS null_keys,
           count(*) FILTER (WHERE NOT incomplete AND holders > 1) AS repeated_keys,
           CASE WHEN enrolled THEN CAST(coalesce(sum(unversioned), 0) AS BIGINT) END AS null_versions
    FROM candidates
    LEFT JOIN per_key USING (table_name)
    GROUP BY table_name, enrolled
)
SELECT *, enrolled AND null_keys + repeated_keys + null_versions = 0 AS ready
FROM counted
