-- A route's entries in order of arrival, cut wherever more than two hours pass without one.
WITH e AS (
  SELECT DISTINCT task_id, lower(rtrim(route_name, ' ')) AS route, entered_at, date_worked
  FROM daily_tasks WHERE route_name IS NOT NULL
), marked AS (
  SELECT *, coalesce(entered_at > lag(entered_at) OVER w + INTERVAL 2 HOUR, true) AS new
  FROM e WINDOW w AS (PARTITION BY route ORDER BY entered_at, task_id)
), numbered AS (
  SELECT *, count(*) FILTER (new) OVER (PARTITION BY route ORDER BY entered_at, task_id) AS sitting FROM marked
)
SELECT route, min(entered_at) AS first_entered_at, max(entered_at) AS last_entered_at, count(*) AS nentries,
       min(date_worked) AS first_day, max(date_worked) AS last_day
FROM numbered GROUP BY route, sitting
