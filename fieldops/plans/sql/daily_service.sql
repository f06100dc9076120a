-- Per property and day of the default period: work visits, flag, hours, crew hours.
SELECT omppropid, date_worked, CAST(count(*) AS INTEGER) AS nvisits, 1 AS visited,
       CAST(sum(nhours) AS DECIMAL(20,2)) AS hours,
       CAST(sum(nhours * ncrew) AS DECIMAL(20,2)) AS crew_hours
FROM daily_tasks
WHERE date_worked BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
  AND lower(rtrim(activity)) = 'work' AND omppropid IS NOT NULL
GROUP BY omppropid, date_worked
