-- The version in force between neighbouring changes of a property's versions, then runs of equal terms.
WITH v AS (
  SELECT DISTINCT * FROM sla_history WHERE effective_start_adj <= effective_end_adj
), changes AS (
  SELECT unit_id, effective_start_adj AS day FROM v UNION SELECT unit_id, effective_end_adj + 1 FROM v
), spans AS (
  SELECT unit_id, day AS first_day, lead(day) OVER (PARTITION BY unit_id ORDER BY day) - 1 AS last_day FROM changes
), won AS (
  SELECT v.*, first_day, last_day
  FROM spans s JOIN v ON v.unit_id = s.unit_id AND s.first_day BETWEEN effective_start_adj AND effective_end_adj
  QUALIFY row_number() OVER (PARTITION BY s.unit_id, first_day ORDER BY effective_start_adj DESC, effective_end_adj DESC,
    sla_min_days DESC NULLS LAST, sla_max_days DESC NULLS LAST, sla_id DESC NULLS LAST, borough DESC, district DESC NULLS LAST) = 1
), marked AS (
  SELECT *, lag(last_day) OVER w IS DISTINCT FROM first_day - 1
    OR lag((borough, district, sla_id, sla_min_days, sla_max_days)) OVER w
       IS DISTINCT FROM (borough, district, sla_id, sla_min_days, sla_max_days) AS new
  FROM won WINDOW w AS (PARTITION BY unit_id ORDER BY first_day)
), runs AS (
  SELECT *, count(*) FILTER (new) OVER (PARTITION BY unit_id ORDER BY first_day) AS run FROM marked
)
SELECT unit_id, borough, district, sla_id, sla_min_days, sla_max_days, min(first_day) AS first_day, max(last_day) AS last_day
FROM runs GROUP BY unit_id, borough, district, sla_id, sla_min_days, sla_max_days, run
