-- Burrow count of every finding from the first bracketed number of its comment.
WITH f AS (
  SELECT inspection_id, CAST(n AS INTEGER) AS finding_no, f.comments AS c
  FROM (SELECT *, unnest(findings) AS f, generate_subscripts(findings, 1) AS n FROM inspections)
), b AS (SELECT *, CASE WHEN strpos(c, '[') > 0 AND strpos(substr(c, strpos(c, '[') + 1), ']') > 0 THEN trim(substr(substr(c, strpos(c, '[') + 1), 1, strpos(substr(c, strpos(c, '[') + 1), ']') - 1)) END AS inside FROM f)
SELECT inspection_id, finding_no, c AS comments, CAST(coalesce(CASE WHEN regexp_full_match(inside, '[+-]?[0-9]+') THEN TRY_CAST(inside AS INTEGER) END, 0) AS INTEGER) AS burrows FROM b
