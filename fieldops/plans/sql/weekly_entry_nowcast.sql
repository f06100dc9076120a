-- The growth of the entries known k days after the work, from all work days old enough, applied to the younger ones.
WITH entries AS (
  SELECT DISTINCT ON (task_id) omppropid, date_worked, entered_at < TIMESTAMP '2024-07-01' AS known,
         greatest(entered_at::DATE - date_worked, 0) AS delay, DATE '2024-07-01' - date_worked AS age
  FROM daily_tasks WHERE lower(rtrim(activity)) = 'work' AND date_worked < DATE '2024-07-01'
), cells AS (
  SELECT age, delay, count(*) AS n FROM entries WHERE known GROUP BY ALL
), growth AS (
  SELECT k, coalesce(sum(n) FILTER (delay <= k) / nullif(sum(n) FILTER (delay <= k - 1), 0), 1) AS g
  FROM (SELECT unnest(range(1, (SELECT max(age) + 1 FROM cells))) AS k) LEFT JOIN cells ON age > k
  GROUP BY k
), ahead AS (
  SELECT k AS age, product(g) OVER (ORDER BY k DESC) AS factor FROM growth
), weeks AS (
  SELECT ref_date, min(ref_date) OVER (PARTITION BY calndr_year, calndr_week) AS week_start FROM calendar
)
SELECT p.district, w.week_start, count(*) FILTER (known) AS received,
       coalesce(sum(coalesce(factor, 1)) FILTER (known), 0) AS estimate, count(*) AS final
FROM entries e LEFT JOIN ahead a ON a.age = e.age LEFT JOIN weeks w ON w.ref_date = e.date_worked
LEFT JOIN properties p ON p.omppropid = e.omppropid
GROUP BY ALL
