SELECT coalesce(here.id, there.id) >> 3 AS range_no,
       count(here.id) AS rows_here,
       count(there.id) AS rows_there,
       bool_and(here IS NOT DISTINCT FROM there) AS in_sync
FROM app_users here
FULL JOIN app_users_backup there ON there.id = here.id
GROUP BY range_no
