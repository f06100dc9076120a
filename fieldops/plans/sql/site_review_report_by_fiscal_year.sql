-- Average weekly service per property and level over the whole fact span, weeks keyed on fiscal year and week.
WITH days AS (
  SELECT ref_date, fiscal_week, fiscal_year, CAST(count(*) OVER (PARTITION BY fiscal_year, fiscal_week) AS INTEGER) AS ndays
  FROM calendar WHERE ref_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
), props AS (
  SELECT * FROM properties
  WHERE obj_withdraw IS NULL OR CAST(obj_withdraw AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
), spine AS (
  SELECT p.omppropid, p.district, p.description, d.ref_date, d.fiscal_week, d.fiscal_year, d.ndays
  FROM props p CROSS JOIN days d
), svc AS (
  SELECT omppropid, date_worked, count(*) AS nvisits, 1 AS visited, sum(nhours) AS hours,
         sum(nhours * ncrew) AS crew_hours
  FROM daily_tasks
  WHERE date_worked BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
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
  SELECT DISTINCT omppropid, description, district, fiscal_year, fiscal_week, ndays, sla_id,
         CASE WHEN ndays < sla_min_days THEN ndays ELSE sla_min_days END AS target_days,
         sum(nvisits) OVER w AS visits, sum(visited) OVER w AS visit_days,
         sum(hours) OVER w AS hours, sum(crew_hours) OVER w AS crew_hours
  FROM rows_sla WINDOW w AS (PARTITION BY omppropid, fiscal_year, fiscal_week)
)
SELECT omppropid, description, sla_id, district, CAST(sum(ndays) AS INTEGER) AS ndays,
       CAST(CAST(sign(sum(visits)) * ((200 * abs(sum(visits)) + count(*)) // (2 * count(*))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avgvisits,
       CAST(CAST(sign(sum(visit_days)) * ((200 * abs(sum(visit_days)) + count(*)) // (2 * count(*))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avgvisitsunq,
       CAST(CAST(sign(sum(hours)) * ((2 * abs(CAST(sum(hours) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avghours,
       CAST(CAST(sign(sum(crew_hours)) * ((2 * abs(CAST(sum(crew_hours) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avgcrewhours
FROM weeks
GROUP BY omppropid, description, sla_id, district
ORDER BY omppropid
