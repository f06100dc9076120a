-- Work visits and crew hours per site and per parent, without a grand total.
WITH t AS (
  SELECT gisobjid, date_worked, coalesce(lower(route_name) LIKE '%packer%', false) AS packer,
         nhours * ncrew AS x, coalesce(lower(notes) LIKE '%overflow%', false) AS overflow,
         coalesce(lower(notes) LIKE '%food%', false) AS food
  FROM daily_tasks WHERE date_worked BETWEEN DATE '2023-12-27' AND DATE '2024-01-23' AND lower(rtrim(activity)) = 'work'
), last_work AS (
  SELECT gisobjid, max(date_worked) AS last_entry FROM daily_tasks WHERE lower(rtrim(activity)) = 'work' GROUP BY gisobjid
), task_m AS (
  SELECT s.omppropid,
         CAST(CASE WHEN count(t.gisobjid) = 0 THEN 1 ELSE count(t.gisobjid) FILTER (WHERE NOT t.packer) END AS INTEGER) AS ncleaning_visits,
         CAST(count(DISTINCT t.date_worked) FILTER (WHERE NOT t.packer) AS INTEGER) AS ncleaning_days,
         CAST(coalesce(sum(t.x) FILTER (WHERE NOT t.packer), 0) AS DECIMAL(20,2)) AS ncleaning_hours,
         CAST(count(t.gisobjid) FILTER (WHERE t.packer) AS INTEGER) AS npacker_visits,
         CAST(count(DISTINCT t.date_worked) FILTER (WHERE t.packer) AS INTEGER) AS npacker_days,
         max(l.last_entry) AS last_entry,
         CAST(count(*) FILTER (WHERE t.overflow) AS INTEGER) AS overflowing,
         CAST(count(*) FILTER (WHERE t.food) AS INTEGER) AS food,
         CAST(count(t.gisobjid) AS BIGINT) AS visits,
         CAST(coalesce(sum(t.x), 0) AS DECIMAL(20,2)) AS crew_hours
  FROM sites s LEFT JOIN t ON t.gisobjid = s.gisobjid LEFT JOIN last_work l ON l.gisobjid = s.gisobjid
  GROUP BY s.omppropid
)
SELECT s.gispropnum, s.omppropid, CAST(count(*) AS INTEGER) AS nsites,
       CAST(sum(m.visits) AS BIGINT) AS visits, CAST(sum(m.crew_hours) AS DECIMAL(20,2)) AS crew_hours
FROM sites s JOIN task_m m ON m.omppropid = s.omppropid
GROUP BY GROUPING SETS ((s.gispropnum, s.omppropid), (s.gispropnum))
