-- Properties never withdrawn or withdrawn between the period's first and last midnight.
SELECT * FROM properties
WHERE obj_withdraw IS NULL
   OR obj_withdraw BETWEEN TIMESTAMP '2023-12-27 00:00:00' AND TIMESTAMP '2024-01-23 00:00:00'
