-- Each covered day per set of terms, then runs of consecutive days.
WITH v AS (
  SELECT * FROM sla_history WHERE effective_start_adj <= effective_end_adj
), starts AS (
  SELECT DISTINCT unit_id, borough, district, sla_id, sla_min_days, sla_max_days, effective_start_adj AS first_day
  FROM v a
  WHERE NOT EXISTS (
    SELECT 1 FROM v b
    WHERE (a.unit_id, a.borough) = (b.unit_id, b.borough) AND a.district IS NOT DISTINCT FROM b.district
      AND a.sla_id IS NOT DISTINCT FROM b.sla_id AND a.sla_min_days IS NOT DISTINCT FROM b.sla_min_days
      AND a.sla_max_days IS NOT DISTINCT FROM b.sla_max_days
      AND b.effective_start_adj < a.effective_start_adj AND b.effective_end_adj >= a.effective_start_adj - 1)
)
SELECT v.unit_id, v.borough, v.district, v.sla_id, v.sla_min_days, v.sla_max_days, s.first_day,
       max(v.effective_end_adj) AS last_day, count(*) AS nversions
FROM v JOIN starts s
  ON v.unit_id = s.unit_id AND v.borough = s.borough AND v.district IS NOT DISTINCT FROM s.district
 AND v.sla_id IS NOT DISTINCT FROM s.sla_id AND v.sla_min_days IS NOT DISTINCT FROM s.sla_min_days
 AND v.sla_max_days IS NOT DISTINCT FROM s.sla_max_days
WHERE s.first_day = (
  SELECT max(t.first_day) FROM starts t
  WHERE t.unit_id = v.unit_id AND t.borough = v.borough AND t.district IS NOT DISTINCT FROM v.district
    AND t.sla_id IS NOT DISTINCT FROM v.sla_id AND t.sla_min_days IS NOT DISTINCT FROM v.sla_min_days
    AND t.sla_max_days IS NOT DISTINCT FROM v.sla_max_days AND t.first_day <= v.effective_start_adj)
GROUP BY ALL
