-- One row per feature finding of every inspection.
SELECT inspection_id, CAST(n AS INTEGER) AS finding_no, omppropid, inspection_date, inspection_status,
       f.feature AS feature, f.findings AS findings, f.comments AS comments
FROM (SELECT *, unnest(findings) AS f, generate_subscripts(findings, 1) AS n FROM inspections)
