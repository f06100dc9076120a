-- Task ids present in more than one row; identical when all copies agree in every column.
WITH g AS (
  SELECT task_id, count(*) AS n FROM daily_tasks
  GROUP BY task_id, omppropid, gisobjid, date_worked, activity, nhours, ncrew, route_name, notes, entered_at
)
SELECT task_id, CAST(sum(n) AS INTEGER) AS copies, CASE WHEN count(*) = 1 THEN 1 ELSE 0 END AS identical
FROM g GROUP BY task_id HAVING sum(n) > 1
