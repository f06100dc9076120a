-- Work-activity task rows dated within the default period, unchanged.
SELECT * FROM daily_tasks
WHERE date_worked BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
  AND lower(rtrim(activity)) = 'work'
