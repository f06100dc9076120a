-- Curated task table: well-formed rows, latest entry per task id, normalised activity.
WITH good AS (
  SELECT * FROM daily_tasks
  WHERE NOT (date_worked IS NULL OR coalesce(nhours < 0 OR nhours > 24, false) OR coalesce(ncrew < 0, false))
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY entered_at DESC) AS rn FROM good
)
SELECT task_id, omppropid, gisobjid, date_worked, activity,
       lower(regexp_replace(activity, '^\s+|\s+$', '', 'g')) AS activity_norm,
       nhours, ncrew, route_name, notes, entered_at
FROM ranked WHERE rn = 1
