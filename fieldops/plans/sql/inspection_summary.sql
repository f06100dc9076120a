-- Per site: completed inspection days, rodent litter findings, burrows, last inspection ever.
WITH comp AS (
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
)
SELECT * FROM insp_m
