-- Full outer range join of the period's days and borough Q's touching versions.
WITH days AS (
  SELECT ref_date FROM calendar WHERE ref_date BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
), v AS (
  SELECT * FROM sla_history
  WHERE borough = 'Q'
    AND (effective_start_adj BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
      OR effective_end_adj BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
      OR DATE '2023-12-27' BETWEEN effective_start_adj AND effective_end_adj
      OR DATE '2024-01-23' BETWEEN effective_start_adj AND effective_end_adj)
)
SELECT d.ref_date, v.unit_id, v.sla_id, v.sla_min_days, v.effective_start_adj, v.effective_end_adj
FROM days d FULL OUTER JOIN v
  ON d.ref_date BETWEEN v.effective_start_adj AND v.effective_end_adj
