-- Work orders with their hierarchy objects, codes matched ignoring case and trailing spaces.
SELECT o.evt_code, b.eob_event, b.eob_object, b.eob_level
FROM work_orders o JOIN order_objects b ON lower(rtrim(b.eob_event)) = lower(rtrim(o.evt_code))
