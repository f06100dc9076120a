-- Each site with its parent's own row (if any) and the parent's site count.
SELECT s.omppropid, s.gispropnum, CASE WHEN o.omppropid IS NULL THEN 0 ELSE 1 END AS parent_has_row,
       o.site_name AS parent_name,
       CAST((SELECT count(*) FROM sites x WHERE x.gispropnum = s.gispropnum) AS INTEGER) AS parent_sites
FROM sites s LEFT JOIN sites o ON o.omppropid = s.gispropnum
