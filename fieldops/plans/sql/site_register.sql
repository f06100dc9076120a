-- Programme sites with the borough from the district's first character.
SELECT omppropid, gispropnum, left(district, 1) AS borough, district, site_name, gisobjid, nrr_name, sla
FROM sites
