-- Per district and week of borough Q: properties reaching their SLA target.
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
SELECT "Boro_Code", district, week_start,
       CAST(count(DISTINCT property_number) AS INTEGER) AS nproperties,
       CAST(count(*) AS INTEGER) AS nrows,
       CAST(count(*) FILTER (WHERE "SLAProgress" = 100) AS INTEGER) AS nmet,
       avg("SLAProgress") AS avg_progress
FROM report WHERE week_start IS NOT NULL
GROUP BY "Boro_Code", district, week_start
