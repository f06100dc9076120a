-- Distinct work days per property and calendar week of the default period.
WITH weeks AS (
  SELECT ref_date, min(ref_date) OVER (PARTITION BY calndr_year, calndr_week) AS week_start
  FROM calendar WHERE ref_date BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
)
SELECT t.omppropid, w.week_start, CAST(count(DISTINCT t.date_worked) AS INTEGER) AS visits
FROM daily_tasks t LEFT JOIN weeks w ON w.ref_date = t.date_worked
WHERE t.date_worked BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
  AND lower(rtrim(t.activity)) = 'work'
GROUP BY t.omppropid, w.week_start
