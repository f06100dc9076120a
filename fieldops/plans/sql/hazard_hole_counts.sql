-- Integer rodent-hole count of every audit hazard row.
SELECT audit_id, prop_id, probhaz, number, CAST(CASE WHEN lower(rtrim(probhaz)) = 'rodent holes' THEN coalesce(CASE WHEN regexp_full_match(trim(number), '[+-]?[0-9]+') THEN TRY_CAST(trim(number) AS INTEGER) END, CASE WHEN number = '10+' THEN 10 END, 0) ELSE 0 END AS INTEGER) AS holes FROM audit_hazards
