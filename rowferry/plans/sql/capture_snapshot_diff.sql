WITH compared AS (
    SELECT coalesce(n.id, o.id) AS id,
           CASE WHEN o.id IS NULL THEN 'INSERT' WHEN n.id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS operation,
           o.version AS old_version, n.version AS new_version,
           o.balance AS old_balance, n.balance AS new_balance,
           concat_ws(',',
                     CASE WHEN o.balance IS DISTINCT FROM n.balance THEN 'balance' END,
                     CASE WHEN o.email IS DISTINCT FROM n.email THEN 'email' END,
                     CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END,
                     CASE WHEN o.referrer_id IS DISTINCT FROM n.referrer_id THEN 'referrer_id' END,
                     CASE WHEN o.updated_at IS DISTINCT FROM n.updated_at THEN 'updated_at' END,
                     CASE WHEN o.updated_by IS DISTINCT FROM n.updated_by THEN 'updated_by' END,
                     CASE WHEN o.version IS DISTINCT FROM n.version THEN 'version' END) AS differing
    FROM app_users_backup o
    FULL JOIN app_users n ON n.id = o.id
)
SELECT id, operation, old_version, new_version, old_balance, new_balance,
       CASE WHEN operation = 'UPDATE' THEN differing END AS changed_columns
FROM compared
WHERE operation <> 'UPDATE' OR differing <> ''
