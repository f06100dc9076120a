-- Borough Q versions touching the default period with a reportable level.
SELECT * FROM sla_history
WHERE borough = 'Q' AND unit_id IS NOT NULL AND sla_id <> 'N'
  AND (effective_start_adj BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
    OR effective_end_adj BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
    OR DATE '2023-12-27' BETWEEN effective_start_adj AND effective_end_adj
    OR DATE '2024-01-23' BETWEEN effective_start_adj AND effective_end_adj)
