-- Hierarchy objects that are programme sites, case significant, trailing spaces ignored.
SELECT b.eob_event, b.eob_object, b.eob_level, s.omppropid, s.gispropnum
FROM order_objects b JOIN sites s ON rtrim(b.eob_object) = rtrim(s.omppropid)
