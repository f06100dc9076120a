-- Parents with more than one site and a site row of their own.
SELECT gispropnum, CAST(count(*) AS INTEGER) AS nsites FROM sites
WHERE gispropnum IN (SELECT omppropid FROM sites)
GROUP BY gispropnum HAVING count(*) > 1
