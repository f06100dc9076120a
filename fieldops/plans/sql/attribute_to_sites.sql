-- Rodent work orders credited to programme sites at their lowest hierarchy level.
WITH lab AS (SELECT boo_event, CAST(count(DISTINCT CAST(boo_date AS DATE)) AS INTEGER) AS ndays,
         CAST(sum(boo_hours) AS DECIMAL(20,2)) AS hours
  FROM booked_hours WHERE boo_act = 10 AND boo_date BETWEEN TIMESTAMP '2023-12-27 00:00:00' AND TIMESTAMP '2024-01-23 00:00:00' GROUP BY boo_event
), cm AS (SELECT add_code, CAST(count(*) AS INTEGER) AS ncomments,
         CAST(sum(CASE WHEN (coalesce(lower(add_text) LIKE '%rat ice%', false) OR coalesce(lower(add_text) LIKE '%dry ice%', false)) THEN 1 ELSE 0 END) AS INTEGER) AS nice
  FROM order_comments WHERE add_entity = 'EVNT' AND add_created BETWEEN TIMESTAMP '2023-12-27 00:00:00' AND TIMESTAMP '2024-01-23 00:00:00' GROUP BY add_code
), wos AS (
  SELECT o.evt_code,
         CAST(l.ndays * greatest(coalesce(c.ncomments, 0), 1) AS INTEGER) AS ndays_baited,
         CAST(l.hours * greatest(coalesce(c.ncomments, 0), 1) AS DECIMAL(20,2)) AS nhours_baiting,
         CAST(coalesce(c.nice, 0) AS INTEGER) AS ndryice
  FROM work_orders o JOIN lab l ON l.boo_event = o.evt_code LEFT JOIN cm c ON c.add_code = o.evt_code
  WHERE lower(rtrim(o.evt_standwork)) = 'pest' AND (lower(evt_desc) LIKE '%rodent%' OR lower(evt_desc) LIKE '% rat %' OR lower(evt_desc) LIKE '% rats %' OR lower(evt_desc) LIKE 'rat %' OR lower(evt_desc) LIKE 'rats %' OR lower(evt_desc) LIKE '% rat' OR lower(evt_desc) LIKE '% rats')
), linked AS (
  SELECT w.*, b.eob_level, s.omppropid
  FROM wos w JOIN order_objects b ON lower(rtrim(b.eob_event)) = lower(rtrim(w.evt_code))
  JOIN sites s ON rtrim(b.eob_object) = rtrim(s.omppropid)
), kept AS (
  SELECT * FROM linked l WHERE eob_level = (SELECT min(eob_level) FROM linked k WHERE k.evt_code = l.evt_code)
), bait_m AS (
  SELECT omppropid, CAST(max(ndays_baited) AS INTEGER) AS ndays_baited,
         CAST(sum(ndryice) AS INTEGER) AS ndryice, CAST(sum(nhours_baiting) AS DECIMAL(20,2)) AS nhours_baiting
  FROM kept GROUP BY omppropid
)
SELECT * FROM bait_m
