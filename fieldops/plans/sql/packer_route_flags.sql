-- Every work task split into packer or cleaning, with its crew hours.
SELECT task_id, route_name,
       CASE WHEN coalesce(lower(route_name) LIKE '%packer%', false) THEN 1 ELSE 0 END AS packer,
       CASE WHEN coalesce(lower(route_name) LIKE '%packer%', false) THEN 0 ELSE 1 END AS cleaning,
       nhours * ncrew AS crew_hours
FROM daily_tasks WHERE lower(rtrim(activity)) = 'work'
