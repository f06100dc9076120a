-- Days from each rodent-finding inspection of a programme site to the next baiting credited to it.
WITH found AS (
  SELECT inspection_id, omppropid, CAST(inspection_date AS DATE) AS inspection_day,
         CAST(len(list_filter(findings, lambda f: lower(rtrim(f.feature)) = 'litter'
                                              AND lower(f.findings) LIKE '%rodent%')) AS INTEGER) AS nrodents
  FROM inspections
  WHERE lower(rtrim(inspection_status)) = 'completed'
    AND CAST(inspection_date AS DATE) BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
    AND omppropid IN (SELECT omppropid FROM sites)
), rodent_orders AS (
  SELECT evt_code FROM work_orders WHERE lower(rtrim(evt_standwork)) = 'pest' AND (lower(evt_desc) LIKE '%rodent%' OR lower(evt_desc) LIKE '% rat %' OR lower(evt_desc) LIKE '% rats %' OR lower(evt_desc) LIKE 'rat %' OR lower(evt_desc) LIKE 'rats %' OR lower(evt_desc) LIKE '% rat' OR lower(evt_desc) LIKE '% rats')
), on_sites AS (
  SELECT lower(rtrim(b.eob_event)) AS event, s.omppropid, b.eob_level
  FROM order_objects b JOIN sites s ON rtrim(b.eob_object) = rtrim(s.omppropid)
), lowest AS (
  SELECT * FROM on_sites o WHERE eob_level = (SELECT min(eob_level) FROM on_sites k WHERE k.event = o.event)
), bait_days AS (
  SELECT DISTINCT l.omppropid, CAST(h.boo_date AS DATE) AS day
  FROM booked_hours h JOIN rodent_orders r ON h.boo_event = r.evt_code
  JOIN lowest l ON l.event = lower(rtrim(r.evt_code))
  WHERE h.boo_act = 10 AND h.boo_date >= TIMESTAMP '2023-12-27 00:00:00'
)
SELECT f.inspection_id, f.omppropid, f.inspection_day, f.nrodents,
       min(b.day) AS first_baiting_day,
       CAST(date_diff('day', f.inspection_day, min(b.day)) AS INTEGER) AS days_to_baiting
FROM found f LEFT JOIN bait_days b ON b.omppropid = f.omppropid AND b.day >= f.inspection_day
WHERE f.nrodents > 0
GROUP BY f.inspection_id, f.omppropid, f.inspection_day, f.nrodents
