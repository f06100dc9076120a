-- Every order comment flagged when it records a dry-ice or rat-ice application.
SELECT add_code, add_entity, add_created, CASE WHEN (coalesce(lower(add_text) LIKE '%rat ice%', false) OR coalesce(lower(add_text) LIKE '%dry ice%', false)) THEN 1 ELSE 0 END AS ice FROM order_comments
