-- Month-by-month programme activity per site over all dates of the facts, zero-filled.
WITH facts AS (
  SELECT CAST(date_worked AS TIMESTAMP) AS d FROM daily_tasks
  UNION ALL SELECT inspection_date FROM inspections UNION ALL SELECT boo_date FROM booked_hours
), months AS (
  SELECT CAST(unnest(generate_series((SELECT date_trunc('month', min(d)) FROM facts)::TIMESTAMP,
                                     (SELECT date_trunc('month', max(d)) FROM facts)::TIMESTAMP,
                                     INTERVAL 1 MONTH)) AS DATE) AS month
), work AS (
  SELECT gisobjid, date_worked,
         count(*) FILTER (WHERE NOT coalesce(lower(route_name) LIKE '%packer%', false)) AS c,
         count(*) FILTER (WHERE coalesce(lower(route_name) LIKE '%packer%', false)) AS p
  FROM daily_tasks
  WHERE lower(rtrim(activity)) = 'work' AND gisobjid IS NOT NULL
  GROUP BY gisobjid, date_worked
), tasks AS (
  SELECT gisobjid, CAST(date_trunc('month', date_worked) AS DATE) AS month,
         sum(c) AS c, sum(p) AS p, count(*) AS d
  FROM work GROUP BY ALL
), insp AS (
  SELECT omppropid, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS i, sum(r) AS r
  FROM (SELECT omppropid, CAST(inspection_date AS DATE) AS day,
               sum(len(list_filter(findings, lambda f: lower(rtrim(f.feature)) = 'litter'
                                                   AND lower(f.findings) LIKE '%rodent%'))) AS r
        FROM inspections
        WHERE lower(rtrim(inspection_status)) = 'completed'
        GROUP BY ALL)
  GROUP BY ALL
), rodent_orders AS (
  SELECT evt_code FROM work_orders WHERE lower(rtrim(evt_standwork)) = 'pest' AND (lower(evt_desc) LIKE '%rodent%' OR lower(evt_desc) LIKE '% rat %' OR lower(evt_desc) LIKE '% rats %' OR lower(evt_desc) LIKE 'rat %' OR lower(evt_desc) LIKE 'rats %' OR lower(evt_desc) LIKE '% rat' OR lower(evt_desc) LIKE '% rats')
), on_sites AS (
  SELECT lower(rtrim(b.eob_event)) AS event, s.omppropid, b.eob_level
  FROM order_objects b JOIN sites s ON rtrim(b.eob_object) = rtrim(s.omppropid)
), lowest AS (
  SELECT * FROM on_sites o WHERE eob_level = (SELECT min(eob_level) FROM on_sites k WHERE k.event = o.event)
), bait AS (
  SELECT omppropid, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS b
  FROM (SELECT DISTINCT l.omppropid, CAST(h.boo_date AS DATE) AS day
        FROM booked_hours h JOIN rodent_orders r ON h.boo_event = r.evt_code
        JOIN lowest l ON l.event = lower(rtrim(r.evt_code))
        WHERE h.boo_act = 10)
  GROUP BY ALL
)
SELECT s.omppropid, m.month,
       CAST(coalesce(t.c, 0) AS INTEGER) AS ncleaning_visits,
       CAST(coalesce(t.p, 0) AS INTEGER) AS npacker_visits,
       CAST(coalesce(t.d, 0) AS INTEGER) AS nwork_days,
       CAST(coalesce(i.i, 0) AS INTEGER) AS ninspection_days,
       CAST(coalesce(i.r, 0) AS INTEGER) AS nrodents,
       CAST(coalesce(b.b, 0) AS INTEGER) AS nbaiting_days
FROM sites s CROSS JOIN months m
LEFT JOIN tasks t ON t.gisobjid = s.gisobjid AND t.month = m.month
LEFT JOIN insp i ON i.omppropid = s.omppropid AND i.month = m.month
LEFT JOIN bait b ON b.omppropid = s.omppropid AND b.month = m.month
