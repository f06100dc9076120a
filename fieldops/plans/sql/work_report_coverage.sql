-- Every work task row judged by each report's own rules for the row's month.
WITH days AS (
  SELECT ref_date, date_trunc('month', ref_date)::DATE AS month, calndr_year, calndr_week FROM calendar
), work AS (
  SELECT t.*, date_trunc('month', date_worked)::DATE AS month, last_day(date_worked) AS month_end
  FROM daily_tasks t WHERE lower(rtrim(activity)) = 'work'
), weekly AS (
  SELECT DISTINCT h.unit_id, d.month, d.calndr_year, d.calndr_week
  FROM sla_history h JOIN days d ON d.ref_date BETWEEN effective_start_adj AND effective_end_adj
  WHERE sla_id <> 'N'
), judged AS (
  SELECT w.month, w.task_id, w.nhours,
         CASE WHEN w.omppropid IS NULL THEN 'none' WHEN p.omppropid IS NOT NULL THEN 'registered'
              WHEN lower(w.omppropid) IN (SELECT lower(omppropid) FROM properties) THEN 'case' ELSE 'unknown' END AS register,
         k.unit_id IS NOT NULL AS in_weekly_sla,
         coalesce(p.omppropid IS NOT NULL AND d.ref_date IS NOT NULL
                  AND (p.obj_withdraw IS NULL OR p.obj_withdraw BETWEEN w.month::TIMESTAMP AND w.month_end::TIMESTAMP), false) AS in_site_review,
         coalesce(w.gisobjid IN (SELECT gisobjid FROM sites WHERE gisobjid IS NOT NULL), false) AS in_pest_report
  FROM work w LEFT JOIN properties p ON p.omppropid = w.omppropid LEFT JOIN days d ON d.ref_date = w.date_worked
  LEFT JOIN weekly k ON k.unit_id = w.omppropid AND k.month = d.month AND k.calndr_year = d.calndr_year AND k.calndr_week = d.calndr_week
)
SELECT month, register, in_weekly_sla, in_site_review, in_pest_report, count(*) AS nrows, count(DISTINCT task_id) AS ntasks,
       CAST(coalesce(sum(nhours), 0) AS DECIMAL(20,2)) AS hours
FROM judged GROUP BY ALL
