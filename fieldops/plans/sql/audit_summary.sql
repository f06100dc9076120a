-- Per site: audits with hazards, rodent holes counted, last audit ever.
WITH hz AS (
  SELECT prop_id, audit_id, CASE WHEN lower(rtrim(probhaz)) = 'rodent holes' THEN coalesce(CASE WHEN regexp_full_match(trim(number), '[+-]?[0-9]+') THEN TRY_CAST(trim(number) AS INTEGER) END, CASE WHEN number = '10+' THEN 10 END, 0) ELSE 0 END AS holes FROM audit_hazards
  WHERE lower(rtrim(inspectiontype)) = 'pip' AND CAST(audit_date AS DATE) BETWEEN DATE '2023-12-27' AND DATE '2024-01-23'
), aud_m AS (
  SELECT s.omppropid,
         CAST(coalesce((SELECT sum(holes) FROM hz WHERE hz.prop_id = s.omppropid), 0) AS INTEGER) AS npip_rodents,
         CAST((SELECT count(DISTINCT audit_id) FROM hz WHERE hz.prop_id = s.omppropid) AS INTEGER) AS npip_audits,
         (SELECT max(CAST(audit_date AS DATE)) FROM audits a WHERE a.prop_id = s.omppropid) AS last_audit
  FROM sites s
)
SELECT * FROM aud_m
