-- Distinct property-days with work in the default period.
SELECT DISTINCT omppropid, date_worked, 1 AS visit FROM daily_tasks
WHERE date_worked BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
  AND lower(rtrim(activity)) = 'work'
