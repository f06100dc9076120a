-- Rodent work orders with labour that credit no programme site, with the reason.
WITH labour AS (
  SELECT boo_event, CAST(count(DISTINCT CAST(boo_date AS DATE)) AS INTEGER) AS ndays,
         CAST(sum(boo_hours) AS DECIMAL(20,2)) AS hours
  FROM booked_hours WHERE boo_act = 10 GROUP BY boo_event
), orders AS (
  SELECT w.evt_code, l.ndays, l.hours FROM work_orders w JOIN labour l ON l.boo_event = w.evt_code
  WHERE lower(rtrim(evt_standwork)) = 'pest' AND (lower(evt_desc) LIKE '%rodent%' OR lower(evt_desc) LIKE '% rat %' OR lower(evt_desc) LIKE '% rats %' OR lower(evt_desc) LIKE 'rat %' OR lower(evt_desc) LIKE 'rats %' OR lower(evt_desc) LIKE '% rat' OR lower(evt_desc) LIKE '% rats')
), objects AS (
  SELECT lower(rtrim(eob_event)) AS event, eob_level,
         rtrim(eob_object) IN (SELECT rtrim(omppropid) FROM sites) AS is_site,
         lower(rtrim(eob_object)) IN (SELECT lower(rtrim(omppropid)) FROM sites) AS is_site_ci
  FROM order_objects
), judged AS (
  SELECT o.*,
         (SELECT count(*) FROM objects b WHERE b.event = lower(rtrim(o.evt_code))) AS n,
         EXISTS (SELECT 1 FROM objects b WHERE b.event = lower(rtrim(o.evt_code)) AND is_site AND eob_level IS NOT NULL) AS credited,
         EXISTS (SELECT 1 FROM objects b WHERE b.event = lower(rtrim(o.evt_code)) AND is_site AND eob_level IS NULL) AS no_level,
         EXISTS (SELECT 1 FROM objects b WHERE b.event = lower(rtrim(o.evt_code)) AND is_site_ci AND eob_level IS NOT NULL) AS other_case
  FROM orders o
)
SELECT evt_code,
       CASE WHEN n = 0 THEN 'no objects' WHEN no_level THEN 'no level' WHEN other_case THEN 'case' ELSE 'no site' END AS reason,
       ndays, hours
FROM judged WHERE NOT credited
