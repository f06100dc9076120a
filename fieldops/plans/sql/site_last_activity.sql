-- Per site, latest work entry, completed inspection and audit over all history.
SELECT s.omppropid,
  (SELECT max(date_worked) FROM daily_tasks t WHERE t.gisobjid = s.gisobjid AND lower(rtrim(activity)) = 'work') AS last_entry,
  (SELECT max(CAST(inspection_date AS DATE)) FROM inspections i
     WHERE i.omppropid = s.omppropid AND lower(rtrim(i.inspection_status)) = 'completed') AS last_inspection,
  (SELECT max(CAST(audit_date AS DATE)) FROM audits a WHERE a.prop_id = s.omppropid) AS last_audit
FROM sites s
