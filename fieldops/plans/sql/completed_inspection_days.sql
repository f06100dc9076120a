-- Per property, days of the period with a completed inspection.
SELECT omppropid, CAST(inspection_date AS DATE) AS inspection_day, CAST(count(*) AS INTEGER) AS ninspections
FROM inspections
WHERE lower(rtrim(inspection_status)) = 'completed'
  AND CAST(inspection_date AS DATE) BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
GROUP BY ALL
