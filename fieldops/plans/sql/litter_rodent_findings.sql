-- Litter findings mentioning rodents, of completed inspections in the period.
WITH f AS (
  SELECT inspection_id, CAST(n AS INTEGER) AS finding_no, omppropid,
         CAST(inspection_date AS DATE) AS inspection_day, f.feature AS feature,
         f.findings AS findings, f.comments AS comments
  FROM (SELECT *, unnest(findings) AS f, generate_subscripts(findings, 1) AS n FROM inspections
        WHERE lower(rtrim(inspection_status)) = 'completed'
          AND CAST(inspection_date AS DATE) BETWEEN DATE '2023-12-27' AND DATE '2024-01-23')
)
SELECT inspection_id, finding_no, omppropid, inspection_day, findings, comments FROM f
WHERE lower(rtrim(feature)) = 'litter' AND lower(findings) LIKE '%rodent%'
