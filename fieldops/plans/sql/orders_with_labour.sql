-- Rodent work orders with activity-10 labour in the period.
WITH lab AS (SELECT boo_event, CAST(count(DISTINCT CAST(boo_date AS DATE)) AS INTEGER) AS ndays,
         CAST(sum(boo_hours) AS DECIMAL(20,2)) AS hours
  FROM booked_hours WHERE boo_act = 10 AND boo_date BETWEEN TIMESTAMP '2023-12-27 00:00:00' AND TIMESTAMP '2024-01-23 00:00:00' GROUP BY boo_event)
SELECT o.evt_code, o.evt_desc, l.ndays, l.hours
FROM work_orders o JOIN lab l ON l.boo_event = o.evt_code
WHERE lower(rtrim(o.evt_standwork)) = 'pest' AND (lower(evt_desc) LIKE '%rodent%' OR lower(evt_desc) LIKE '% rat %' OR lower(evt_desc) LIKE '% rats %' OR lower(evt_desc) LIKE 'rat %' OR lower(evt_desc) LIKE 'rats %' OR lower(evt_desc) LIKE '% rat' OR lower(evt_desc) LIKE '% rats')
