-- Spells without burrows after baiting, and the Kaplan-Meier estimate over them.
WITH counted AS (
  SELECT i.omppropid, CAST(i.inspection_date AS DATE) AS day, f.feature AS feature,
         trim(regexp_extract(f.comments, '^[^\[]*\[([^\]]*)\]', 1)) AS inside
  FROM inspections i LEFT JOIN LATERAL (SELECT unnest(i.findings) AS f) ON true
  WHERE lower(rtrim(i.inspection_status)) = 'completed' AND i.omppropid IN (SELECT omppropid FROM sites)
), days AS (
  SELECT omppropid, day, CAST(coalesce(sum(CASE WHEN lower(rtrim(feature)) = 'litter' AND regexp_full_match(inside, '[+-]?[0-9]+')
                                               THEN TRY_CAST(inside AS INTEGER) END), 0) AS BIGINT) AS burrows
  FROM counted GROUP BY omppropid, day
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
), spells AS (
  SELECT omppropid, day AS baited_on, lead(day) OVER (PARTITION BY omppropid ORDER BY day) AS next_baited_on
  FROM (SELECT DISTINCT omppropid, day FROM baited)
), ended AS (
  SELECT omppropid, coalesce(min(day) FILTER (burrows > 0), max(day)) - baited_on AS days, bool_or(burrows > 0) AS back
  FROM spells JOIN days USING (omppropid)
  WHERE day > baited_on AND (next_baited_on IS NULL OR day <= next_baited_on)
  GROUP BY omppropid, baited_on
), lengths AS (
  SELECT nrr_name, days, count(*) AS n, count(*) FILTER (back) AS returned
  FROM ended JOIN sites USING (omppropid) GROUP BY ALL
), risks AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY nrr_name ORDER BY days DESC) AS BIGINT) AS at_risk FROM lengths
)
SELECT nrr_name, CAST(days AS INTEGER) AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY nrr_name ORDER BY days) AS burrow_free
FROM risks WHERE returned > 0
