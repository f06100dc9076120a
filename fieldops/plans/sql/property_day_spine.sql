-- Every reviewed property with every calendar day of the default period.
WITH days AS (
  SELECT ref_date, fiscal_week, CAST(count(*) OVER (PARTITION BY fiscal_week) AS INTEGER) AS ndays
  FROM calendar WHERE ref_date BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
), props AS (
  SELECT * FROM properties
  WHERE obj_withdraw IS NULL
     OR CAST(obj_withdraw AS DATE) BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
)
SELECT p.omppropid, p.district, left(p.district, 1) AS borough, d.ref_date, d.fiscal_week, d.ndays
FROM props p CROSS JOIN days d
