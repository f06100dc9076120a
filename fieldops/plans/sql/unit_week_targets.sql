-- Distinct SLA terms per unit and week for borough Q over the default period.
WITH weeks AS (
  SELECT ref_date, min(ref_date) OVER (PARTITION BY calndr_year, calndr_week) AS week_start
  FROM calendar WHERE ref_date BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
), v AS (
  SELECT * FROM sla_history
  WHERE borough = 'Q'
    AND (effective_start_adj BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
      OR effective_end_adj BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
      OR DATE '2023-12-27' BETWEEN effective_start_adj AND effective_end_adj
      OR DATE '2024-01-23' BETWEEN effective_start_adj AND effective_end_adj)
)
SELECT DISTINCT w.week_start, v.unit_id, p.description AS unit_desc, v.borough, v.district,
       v.sla_id, v.sla_min_days, v.sla_max_days
FROM v LEFT JOIN weeks w ON w.ref_date BETWEEN v.effective_start_adj AND v.effective_end_adj
LEFT JOIN properties p ON p.omppropid = v.unit_id
