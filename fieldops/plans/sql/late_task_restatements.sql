-- Property-weeks whose distinct work days change with entries made after 2024-07-01.
WITH weeks AS (
  SELECT ref_date, min(ref_date) OVER (PARTITION BY calndr_year, calndr_week) AS week_start FROM calendar
), c AS (
  SELECT t.omppropid, w.week_start,
         count(DISTINCT t.date_worked) FILTER (WHERE t.entered_at < TIMESTAMP '2024-07-01 00:00:00') AS before,
         count(DISTINCT t.date_worked) AS after
  FROM daily_tasks t LEFT JOIN weeks w ON w.ref_date = t.date_worked
  WHERE lower(rtrim(t.activity)) = 'work' AND t.date_worked < DATE '2024-07-01'
  GROUP BY t.omppropid, w.week_start
)
SELECT omppropid, week_start, CAST(before AS INTEGER) AS before, CAST(after AS INTEGER) AS after
FROM c WHERE before <> after
