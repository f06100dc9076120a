-- Per work order: distinct days and hours of activity-10 labour from start to end midnight.
SELECT boo_event, CAST(count(DISTINCT CAST(boo_date AS DATE)) AS INTEGER) AS ndays,
         CAST(sum(boo_hours) AS DECIMAL(20,2)) AS hours
  FROM booked_hours WHERE boo_act = 10 AND boo_date BETWEEN TIMESTAMP '2023-12-27 00:00:00' AND TIMESTAMP '2024-01-23 00:00:00' GROUP BY boo_event
