-- Every SLA version valid on each property-day of service in the default period.
WITH svc AS (
  SELECT omppropid, date_worked, CAST(count(*) AS INTEGER) AS nvisits
  FROM daily_tasks
  WHERE date_worked BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
    AND lower(rtrim(activity)) = 'work' AND omppropid IS NOT NULL
  GROUP BY omppropid, date_worked
)
SELECT s.omppropid, s.date_worked, s.nvisits, h.sla_id, h.sla_min_days, h.effective_start_adj
FROM svc s LEFT JOIN sla_history h
  ON h.unit_id = s.omppropid AND s.date_worked BETWEEN h.effective_start_adj AND h.effective_end_adj
