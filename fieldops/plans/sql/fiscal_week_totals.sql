-- Each property-day of the default period with its fiscal week's zero-filled totals.
WITH days AS (
  SELECT ref_date, fiscal_week, CAST(count(*) OVER (PARTITION BY fiscal_week) AS INTEGER) AS ndays
  FROM calendar WHERE ref_date BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
), props AS (
  SELECT * FROM properties
  WHERE obj_withdraw IS NULL OR CAST(obj_withdraw AS DATE) BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
), spine AS (
  SELECT p.omppropid, p.district, p.description, d.ref_date, d.fiscal_week, d.ndays
  FROM props p CROSS JOIN days d
), svc AS (
  SELECT omppropid, date_worked, count(*) AS nvisits, 1 AS visited, sum(nhours) AS hours,
         sum(nhours * ncrew) AS crew_hours
  FROM daily_tasks
  WHERE date_worked BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
    AND lower(rtrim(activity)) = 'work' AND omppropid IS NOT NULL
  GROUP BY omppropid, date_worked
), filled AS (
  SELECT s.*, coalesce(v.nvisits, 0) AS nvisits, coalesce(v.visited, 0) AS visited,
         coalesce(v.hours, 0) AS hours, coalesce(v.crew_hours, 0) AS crew_hours
  FROM spine s LEFT JOIN svc v ON v.omppropid = s.omppropid AND v.date_worked = s.ref_date
)
SELECT omppropid, ref_date, fiscal_week,
       CAST(sum(nvisits) OVER w AS BIGINT) AS week_visits,
       CAST(sum(visited) OVER w AS BIGINT) AS week_visit_days,
       CAST(sum(hours) OVER w AS DECIMAL(20,2)) AS week_hours,
       CAST(sum(crew_hours) OVER w AS DECIMAL(20,2)) AS week_crew_hours
FROM filled WINDOW w AS (PARTITION BY omppropid, fiscal_week)
