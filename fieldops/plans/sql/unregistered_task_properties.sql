-- Property ids of work tasks that the property register does not hold, with their extent.
SELECT omppropid,
       CAST(count(DISTINCT task_id) AS INTEGER) AS ntasks,
       CAST(count(DISTINCT date_worked) AS INTEGER) AS nwork_days,
       min(date_worked) AS first_day, max(date_worked) AS last_day
FROM daily_tasks
WHERE lower(rtrim(activity)) = 'work' AND omppropid IS NOT NULL
  AND omppropid NOT IN (SELECT omppropid FROM properties WHERE omppropid IS NOT NULL)
GROUP BY omppropid
