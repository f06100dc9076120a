-- Days of the default period with the first selected day and size of their week.
SELECT ref_date, calndr_year, calndr_week, fiscal_week,
       min(ref_date) OVER w AS week_start, CAST(count(*) OVER w AS INTEGER) AS week_days
FROM calendar
WHERE ref_date BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
WINDOW w AS (PARTITION BY calndr_year, calndr_week)
