-- Runs of consecutive weeks below the SLA target per property and level of borough Q.
WITH report AS (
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
  ), targets AS (
    SELECT DISTINCT w.week_start, v.unit_id, v.borough, v.district, v.sla_id, v.sla_min_days,
           v.sla_max_days
    FROM v LEFT JOIN weeks w ON w.ref_date BETWEEN v.effective_start_adj AND v.effective_end_adj
  ), visits AS (
    SELECT t.omppropid, w.week_start, count(DISTINCT t.date_worked) AS visits
    FROM daily_tasks t LEFT JOIN weeks w ON w.ref_date = t.date_worked
    WHERE t.date_worked BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
      AND lower(rtrim(t.activity)) = 'work'
    GROUP BY ALL
  )
  SELECT t.week_start, t.borough AS "Boro_Code", t.district, t.sla_id AS sla,
         t.unit_id AS property_number, p.description AS property_name,
         CAST(coalesce(x.visits, 0) AS INTEGER) AS visits,
         CASE WHEN t.sla_min_days IS NULL OR t.sla_min_days = 0 THEN NULL
              WHEN coalesce(x.visits, 0) > t.sla_min_days THEN 100.0
              ELSE coalesce(x.visits, 0) * 100.0 / t.sla_min_days END::DOUBLE AS "SLAProgress"
  FROM targets t
  LEFT JOIN visits x ON x.omppropid = t.unit_id AND x.week_start = t.week_start
  LEFT JOIN properties p ON p.omppropid = t.unit_id
  WHERE t.unit_id IS NOT NULL AND t.sla_id <> 'N'
)
, week_ends AS (
  SELECT min(ref_date) AS week_start, max(ref_date) AS week_end FROM calendar
  WHERE ref_date BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
  GROUP BY calndr_year, calndr_week
), short AS (
  SELECT r."Boro_Code", r.district, r.property_number, r.property_name, r.sla, r.week_start,
         e.week_end, min(r."SLAProgress") AS worst
  FROM report r JOIN week_ends e ON e.week_start = r.week_start
  GROUP BY ALL
  HAVING bool_or(coalesce(r."SLAProgress" < 100, false))
), heads AS (
  -- A short week that does not follow another short week of its property and level.
  SELECT s.* FROM short s WHERE NOT EXISTS (
    SELECT 1 FROM short p
    WHERE p."Boro_Code" = s."Boro_Code" AND p.district IS NOT DISTINCT FROM s.district
      AND p.property_number = s.property_number
      AND p.property_name IS NOT DISTINCT FROM s.property_name AND p.sla = s.sla
      AND p.week_end + 1 = s.week_start)
), labelled AS (
  SELECT s.*, (SELECT max(h.week_start) FROM heads h
               WHERE h."Boro_Code" = s."Boro_Code" AND h.district IS NOT DISTINCT FROM s.district
                 AND h.property_number = s.property_number
                 AND h.property_name IS NOT DISTINCT FROM s.property_name AND h.sla = s.sla
                 AND h.week_start <= s.week_start) AS head_start
  FROM short s
)
SELECT "Boro_Code", district, property_number, property_name, sla,
       min(week_start) AS streak_start, max(week_end) AS streak_end,
       CAST(count(*) AS INTEGER) AS weeks, min(worst) AS min_progress
FROM labelled
GROUP BY "Boro_Code", district, property_number, property_name, sla, head_start
