-- Per work order: order-level comments in the period and those recording ice.
SELECT add_code, CAST(count(*) AS INTEGER) AS ncomments,
         CAST(sum(CASE WHEN (coalesce(lower(add_text) LIKE '%rat ice%', false) OR coalesce(lower(add_text) LIKE '%dry ice%', false)) THEN 1 ELSE 0 END) AS INTEGER) AS nice
  FROM order_comments WHERE add_entity = 'EVNT' AND add_created BETWEEN TIMESTAMP '2023-12-27 00:00:00' AND TIMESTAMP '2024-01-23 00:00:00' GROUP BY add_code
