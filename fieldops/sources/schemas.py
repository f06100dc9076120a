"""Declared schemas of the twelve source tables.

Every job reads its inputs through these types, so a table whose columns or
types drift fails at read time instead of producing silently wrong numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

HOURS = T.DecimalType(10, 2)

CALENDAR = T.StructType([
    T.StructField("ref_date", T.DateType()),
    T.StructField("calndr_week", T.IntegerType()),
    T.StructField("calndr_year", T.IntegerType()),
    T.StructField("fiscal_week", T.IntegerType()),
    T.StructField("fiscal_year", T.IntegerType()),
])

PROPERTIES = T.StructType([
    T.StructField("omppropid", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("obj_withdraw", T.TimestampNTZType()),
])

SLA_HISTORY = T.StructType([
    T.StructField("unit_id", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("sla_id", T.StringType()),
    T.StructField("sla_min_days", T.IntegerType()),
    T.StructField("sla_max_days", T.IntegerType()),
    T.StructField("effective_start_adj", T.DateType()),
    T.StructField("effective_end_adj", T.DateType()),
])

DAILY_TASKS = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("omppropid", T.StringType()),
    T.StructField("gisobjid", T.LongType()),
    T.StructField("date_worked", T.DateType()),
    T.StructField("activity", T.StringType()),
    T.StructField("nhours", HOURS),
    T.StructField("ncrew", T.IntegerType()),
    T.StructField("route_name", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("entered_at", T.TimestampNTZType()),
])

SITES = T.StructType([
    T.StructField("omppropid", T.StringType()),
    T.StructField("gispropnum", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("gisobjid", T.LongType()),
    T.StructField("nrr_name", T.StringType()),
    T.StructField("sla", T.StringType()),
])

FINDING = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("findings", T.StringType()),
    T.StructField("comments", T.StringType()),
])

INSPECTIONS = T.StructType([
    T.StructField("inspection_id", T.LongType()),
    T.StructField("omppropid", T.StringType()),
    T.StructField("inspection_date", T.TimestampNTZType()),
    T.StructField("inspection_status", T.StringType()),
    T.StructField("findings", T.ArrayType(FINDING)),
])

AUDITS = T.StructType([
    T.StructField("audit_id", T.LongType()),
    T.StructField("prop_id", T.StringType()),
    T.StructField("audit_date", T.TimestampNTZType()),
    T.StructField("inspectiontype", T.StringType()),
])

AUDIT_HAZARDS = T.StructType([
    T.StructField("audit_id", T.LongType()),
    T.StructField("prop_id", T.StringType()),
    T.StructField("audit_date", T.TimestampNTZType()),
    T.StructField("inspectiontype", T.StringType()),
    T.StructField("probhaz", T.StringType()),
    T.StructField("number", T.StringType()),
])

WORK_ORDERS = T.StructType([
    T.StructField("evt_code", T.StringType()),
    T.StructField("evt_standwork", T.StringType()),
    T.StructField("evt_desc", T.StringType()),
    T.StructField("evt_created", T.TimestampNTZType()),
])

BOOKED_HOURS = T.StructType([
    T.StructField("boo_code", T.LongType()),
    T.StructField("boo_event", T.StringType()),
    T.StructField("boo_date", T.TimestampNTZType()),
    T.StructField("boo_hours", HOURS),
    T.StructField("boo_act", T.IntegerType()),
])

ORDER_COMMENTS = T.StructType([
    T.StructField("add_code", T.StringType()),
    T.StructField("add_entity", T.StringType()),
    T.StructField("add_created", T.TimestampNTZType()),
    T.StructField("add_text", T.StringType()),
])

ORDER_OBJECTS = T.StructType([
    T.StructField("eob_event", T.StringType()),
    T.StructField("eob_object", T.StringType()),
    T.StructField("eob_level", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "calendar": CALENDAR,
    "properties": PROPERTIES,
    "sla_history": SLA_HISTORY,
    "daily_tasks": DAILY_TASKS,
    "sites": SITES,
    "inspections": INSPECTIONS,
    "audits": AUDITS,
    "audit_hazards": AUDIT_HAZARDS,
    "work_orders": WORK_ORDERS,
    "booked_hours": BOOKED_HOURS,
    "order_comments": ORDER_COMMENTS,
    "order_objects": ORDER_OBJECTS,
}
