-- Zero-filled weekly totals, prorated target and idle flag per property, fiscal week and level.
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
), rows_sla AS (
  SELECT f.*, h.sla_id, h.sla_min_days
  FROM filled f LEFT JOIN sla_history h
    ON h.unit_id = f.omppropid AND f.ref_date BETWEEN h.effective_start_adj AND h.effective_end_adj
), weeks AS (
  SELECT DISTINCT omppropid, description, district, fiscal_week, ndays, sla_id,
         CASE WHEN ndays < sla_min_days THEN ndays ELSE sla_min_days END AS target_days,
         sum(nvisits) OVER w AS visits, sum(visited) OVER w AS visit_days,
         sum(hours) OVER w AS hours, sum(crew_hours) OVER w AS crew_hours
  FROM rows_sla WINDOW w AS (PARTITION BY omppropid, fiscal_week)
)
SELECT omppropid, district, fiscal_week, ndays, sla_id, (target_days / 7.0)::DOUBLE AS target,
       CAST(visits AS BIGINT) AS visits, CAST(visit_days AS BIGINT) AS visit_days,
       CAST(hours AS DECIMAL(20,2)) AS hours, CAST(crew_hours AS DECIMAL(20,2)) AS crew_hours,
       CASE WHEN visit_days = 0 THEN 1 ELSE 0 END AS idle
FROM weeks
