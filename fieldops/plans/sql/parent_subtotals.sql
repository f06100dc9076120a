-- Labelled subtotal rows of parents with several sites and a row of their own.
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
), comp AS (
  SELECT * FROM inspections WHERE lower(rtrim(inspection_status)) = 'completed'
), inp AS (
  SELECT * FROM comp WHERE CAST(inspection_date AS DATE) BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
), lf AS (
  SELECT omppropid, f.findings AS txt, f.comments AS c
  FROM (SELECT omppropid, unnest(findings) AS f FROM inp) WHERE lower(rtrim(f.feature)) = 'litter'
), lfb AS (SELECT *, CASE WHEN strpos(c, '[') > 0 AND strpos(substr(c, strpos(c, '[') + 1), ']') > 0 THEN trim(substr(substr(c, strpos(c, '[') + 1), 1, strpos(substr(c, strpos(c, '[') + 1), ']') - 1)) END AS inside FROM lf
), insp_m AS (
  SELECT s.omppropid,
         CAST(coalesce((SELECT count(DISTINCT CAST(inspection_date AS DATE)) FROM inp WHERE inp.omppropid = s.omppropid), 0) AS INTEGER) AS ninspections,
         CAST(coalesce((SELECT count(*) FROM lfb WHERE lfb.omppropid = s.omppropid AND lower(txt) LIKE '%rodent%'), 0) AS INTEGER) AS nrodents,
         CAST(coalesce((SELECT sum(coalesce(CASE WHEN regexp_full_match(inside, '[+-]?[0-9]+') THEN TRY_CAST(inside AS INTEGER) END, 0)) FROM lfb WHERE lfb.omppropid = s.omppropid), 0) AS INTEGER) AS nburrows,
         (SELECT max(CAST(inspection_date AS DATE)) FROM comp WHERE comp.omppropid = s.omppropid) AS last_inspection
  FROM sites s
), hz AS (
  SELECT prop_id, audit_id, CASE WHEN lower(rtrim(probhaz)) = 'rodent holes' THEN coalesce(CASE WHEN regexp_full_match(trim(number), '[+-]?[0-9]+') THEN TRY_CAST(trim(number) AS INTEGER) END, CASE WHEN number = '10+' THEN 10 END, 0) ELSE 0 END AS holes FROM audit_hazards
  WHERE lower(rtrim(inspectiontype)) = 'pip' AND CAST(audit_date AS DATE) BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
), aud_m AS (
  SELECT s.omppropid,
         CAST(coalesce((SELECT sum(holes) FROM hz WHERE hz.prop_id = s.omppropid), 0) AS INTEGER) AS npip_rodents,
         CAST((SELECT count(DISTINCT audit_id) FROM hz WHERE hz.prop_id = s.omppropid) AS INTEGER) AS npip_audits,
         (SELECT max(CAST(audit_date AS DATE)) FROM audits a WHERE a.prop_id = s.omppropid) AS last_audit
  FROM sites s
), lab AS (SELECT boo_event, CAST(count(DISTINCT CAST(boo_date AS DATE)) AS INTEGER) AS ndays,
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
), m AS (
  SELECT left(s.district, 1) AS borough, s.nrr_name, s.district, s.gispropnum, s.omppropid, s.site_name, s.sla,
         t.ncleaning_visits, t.ncleaning_days, t.ncleaning_hours, t.npacker_visits, t.npacker_days, t.last_entry,
         i.ninspections, i.nrodents, i.nburrows, i.last_inspection,
         a.npip_audits, a.npip_rodents, a.last_audit,
         coalesce(b.ndays_baited, 0) AS ndays_baited, CAST(coalesce(b.nhours_baiting, 0) AS DECIMAL(20,2)) AS nhours_baiting,
         coalesce(b.ndryice, 0) AS ndryice
  FROM sites s JOIN task_m t ON t.omppropid = s.omppropid JOIN insp_m i ON i.omppropid = s.omppropid
  JOIN aud_m a ON a.omppropid = s.omppropid LEFT JOIN bait_m b ON b.omppropid = s.omppropid
), card AS (
  SELECT gispropnum, omppropid, CAST(count(*) AS INTEGER) AS nsites,
         CAST(sum(ncleaning_visits) AS INTEGER) AS ncleaning_visits, CAST(sum(ncleaning_days) AS INTEGER) AS ncleaning_days,
         CAST(sum(ncleaning_hours) AS DECIMAL(20,2)) AS ncleaning_hours, CAST(sum(npacker_visits) AS INTEGER) AS npacker_visits,
         CAST(sum(npacker_days) AS INTEGER) AS npacker_days, max(last_entry) AS last_entry,
         CAST(sum(ninspections) AS INTEGER) AS ninspections, CAST(sum(nrodents) AS INTEGER) AS nrodents,
         CAST(sum(nburrows) AS INTEGER) AS nburrows, max(last_inspection) AS last_inspection,
         CAST(sum(npip_audits) AS INTEGER) AS npip_audits, CAST(sum(npip_rodents) AS INTEGER) AS npip_rodents,
         max(last_audit) AS last_audit, CAST(sum(ndays_baited) AS INTEGER) AS ndays_baited,
         CAST(sum(nhours_baiting) AS DECIMAL(20,2)) AS nhours_baiting, CAST(sum(ndryice) AS INTEGER) AS ndryice
  FROM m GROUP BY GROUPING SETS ((gispropnum, omppropid), (gispropnum))
), sub AS (
  SELECT c.*, left(o.district, 1) AS borough, o.nrr_name, o.district, o.site_name, o.sla
  FROM card c JOIN sites o ON o.omppropid = c.gispropnum AND o.gispropnum = c.gispropnum
  WHERE c.omppropid IS NULL AND c.nsites > 1
)
SELECT gispropnum, omppropid, borough, nrr_name, district, site_name, sla, ncleaning_visits, npacker_visits,
       ninspections, npip_rodents, ndays_baited, nhours_baiting, ndryice, last_entry
FROM sub
