-- Burrows at each programme site's successive inspection days, with the baiting in between.
WITH counted AS (
  SELECT i.omppropid, CAST(i.inspection_date AS DATE) AS day, f.feature AS feature,
         trim(regexp_extract(f.comments, '^[^\[]*\[([^\]]*)\]', 1)) AS inside
  FROM inspections i LEFT JOIN LATERAL (SELECT unnest(i.findings) AS f) ON true
  WHERE lower(rtrim(i.inspection_status)) = 'completed' AND i.omppropid IN (SELECT omppropid FROM sites)
), days AS (
  SELECT omppropid, day, CAST(coalesce(sum(CASE WHEN lower(rtrim(feature)) = 'litter' AND regexp_full_match(inside, '[+-]?[0-9]+')
                                               THEN TRY_CAST(inside AS INTEGER) END), 0) AS BIGINT) AS burrows
  FROM counted GROUP BY omppropid, day
), pairs AS (
  SELECT omppropid, day AS inspected_on, lead(day) OVER w AS next_inspected_on,
         burrows AS burrows_before, lead(burrows) OVER w AS burrows_after
  FROM days WINDOW w AS (PARTITION BY omppropid ORDER BY day)
), linked AS (
  SELECT o.evt_code, s.omppropid, b.eob_level
  FROM work_orders o JOIN order_objects b ON lower(rtrim(b.eob_event)) = lower(rtrim(o.evt_code))
  JOIN sites s ON rtrim(b.eob_object) = rtrim(s.omppropid)
  WHERE lower(rtrim(o.evt_standwork)) = 'pest' AND (lower(evt_desc) LIKE '%rodent%' OR lower(evt_desc) LIKE '% rat %' OR lower(evt_desc) LIKE '% rats %' OR lower(evt_desc) LIKE 'rat %' OR lower(evt_desc) LIKE 'rats %' OR lower(evt_desc) LIKE '% rat' OR lower(evt_desc) LIKE '% rats')
), credited AS (
  SELECT DISTINCT evt_code, omppropid FROM linked l
  WHERE eob_level = (SELECT min(eob_level) FROM linked k WHERE k.evt_code = l.evt_code)
), baited AS (
  SELECT c.omppropid, CAST(h.boo_date AS DATE) AS day, h.boo_hours
  FROM credited c JOIN booked_hours h ON h.boo_event = c.evt_code AND h.boo_act = 10
)
SELECT p.omppropid, inspected_on, next_inspected_on, burrows_before, burrows_after,
       CAST(count(DISTINCT b.day) AS INTEGER) AS days_baited,
       CAST(coalesce(sum(b.boo_hours), 0) AS DECIMAL(20,2)) AS hours_baited
FROM pairs p LEFT JOIN baited b ON b.omppropid = p.omppropid AND b.day >= inspected_on AND b.day < next_inspected_on
WHERE next_inspected_on IS NOT NULL
GROUP BY ALL
