"""Monthly site activity on a span that starts and ends mid-month.

All rows are made up for the test.
"""

from datetime import date, datetime
from decimal import Decimal

from fieldops.plans import pest
from fieldops.sources.schemas import SCHEMAS

S, E = date(2024, 1, 15), date(2024, 3, 10)


def _task(task_id, day, route, activity="work", gisobjid=7):
    return (task_id, "S1", gisobjid, day, activity, Decimal("1.00"), 2, route, None,
            datetime(day.year, day.month, day.day, 18))


def test_months_of_the_span_with_only_days_inside_counted(spark):
    sites = spark.createDataFrame(
        [("S1", "P1", "Q-01", "one", 7, "n", "A"), ("S2", "P1", "Q-01", "two", None, "n", "A")],
        SCHEMAS["sites"])
    tasks = spark.createDataFrame([
        _task(1, date(2024, 1, 14), "cleaning"),           # before the span
        _task(2, date(2024, 1, 20), "cleaning"),
        _task(3, date(2024, 1, 20), None),                  # same day: one work day
        _task(4, date(2024, 2, 3), "Packer 2"),
        _task(5, date(2024, 2, 3), "cleaning", "travel"),   # not work
        _task(6, date(2024, 3, 11), "cleaning"),           # after the span
        _task(7, date(2024, 3, 1), "cleaning", gisobjid=None),
    ], SCHEMAS["daily_tasks"])
    finding = ("litter", "rodent droppings", None)
    inspections = spark.createDataFrame([
        (1, "S1", datetime(2024, 2, 29, 23), "Completed", [finding, finding]),
        (2, "S1", datetime(2024, 2, 29, 8), "completed", [("litter", "paper", None)]),
        (3, "S1", datetime(2024, 3, 10, 9), "open", [finding]),
        (4, "S2", datetime(2024, 3, 10, 9), "completed", [finding]),
    ], SCHEMAS["inspections"])
    orders = spark.createDataFrame([("W1", "pest", "rodent bait", None)], SCHEMAS["work_orders"])
    objects = spark.createDataFrame([("w1", "S2", 1)], SCHEMAS["order_objects"])
    bookings = spark.createDataFrame([
        (1, "W1", datetime(2024, 3, 10, 23), Decimal("1.00"), 10),
        (2, "W1", datetime(2024, 3, 11, 0), Decimal("1.00"), 10),   # after the span
        (3, "W1", datetime(2024, 1, 16, 7), Decimal("1.00"), 20),   # other activity
    ], SCHEMAS["booked_hours"])
    got = pest.site_monthly_activity(sites, tasks, inspections, orders, bookings, objects, S, E)
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == [
        ("S1", date(2024, 1, 1), 2, 0, 1, 0, 0, 0),
        ("S1", date(2024, 2, 1), 0, 1, 1, 1, 2, 0),
        ("S1", date(2024, 3, 1), 0, 0, 0, 0, 0, 0),
        ("S2", date(2024, 1, 1), 0, 0, 0, 0, 0, 0),
        ("S2", date(2024, 2, 1), 0, 0, 0, 0, 0, 0),
        ("S2", date(2024, 3, 1), 0, 0, 0, 1, 1, 1),
    ]
