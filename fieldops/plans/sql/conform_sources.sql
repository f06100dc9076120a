-- Row count of every source table.
SELECT 'calendar' AS table_name, CAST(count(*) AS BIGINT) AS nrows FROM calendar
UNION ALL
SELECT 'properties' AS table_name, CAST(count(*) AS BIGINT) AS nrows FROM properties
UNION ALL
SELECT 'sla_history' AS table_name, CAST(count(*) AS BIGINT) AS nrows FROM sla_history
UNION ALL
SELECT 'daily_tasks' AS table_name, CAST(count(*) AS BIGINT) AS nrows FROM daily_tasks
UNION ALL
SELECT 'sites' AS table_name, CAST(count(*) AS BIGINT) AS nrows FROM sites
UNION ALL
SELECT 'inspections' AS table_name, CAST(count(*) AS BIGINT) AS nrows FROM inspections
UNION ALL
SELECT 'audits' AS table_name, CAST(count(*) AS BIGINT) AS nrows FROM audits
UNION ALL
SELECT 'audit_hazards' AS table_name, CAST(count(*) AS BIGINT) AS nrows FROM audit_hazards
UNION ALL
SELECT 'work_orders' AS table_name, CAST(count(*) AS BIGINT) AS nrows FROM work_orders
UNION ALL
SELECT 'booked_hours' AS table_name, CAST(count(*) AS BIGINT) AS nrows FROM booked_hours
UNION ALL
SELECT 'order_comments' AS table_name, CAST(count(*) AS BIGINT) AS nrows FROM order_comments
UNION ALL
SELECT 'order_objects' AS table_name, CAST(count(*) AS BIGINT) AS nrows FROM order_objects
