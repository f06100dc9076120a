-- Per work order, its programme-site objects at the lowest level.
WITH x AS (
  SELECT lower(rtrim(b.eob_event)) AS event, s.omppropid, b.eob_level
  FROM order_objects b JOIN sites s ON rtrim(b.eob_object) = rtrim(s.omppropid)
)
SELECT * FROM x WHERE eob_level = (SELECT min(eob_level) FROM x y WHERE y.event = x.event)
