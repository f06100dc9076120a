"""Rodent inspection response checked against a brute-force search.

All rows are made up for the test. The fixed case covers same-day baiting,
baiting before the inspection, after the period and before its start, the
wrong activity, non-rodent orders, tied lowest levels, codes differing in
case and trailing spaces, several inspections of one site on one day, and
inspections that are not completed, not at a site or without rodents. The
random case draws many inspections and bookings over a few sites.
"""

import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

from fieldops.plans import pest
from fieldops.sources.schemas import SCHEMAS

S, E = date(2024, 1, 1), date(2024, 1, 23)
RODENT_DESC = re.compile(r"rodent| rats? |\Arats? | rats?\Z")


def _finding(feature, text):
    return (feature, text, None)


SITES = [("S1", "P1", "Q-01", "one", 1, "n", "A"), ("S2", "P1", "Q-01", "two", 2, "n", "A"),
         ("S3", "P3", "Q-02", "three", 3, "n", "B")]
INSPECTIONS = [
    (1, "S1", datetime(2024, 1, 3, 9), "completed",
     [_finding("litter", "Rodent droppings"), _finding("litter", "paper")]),
    (2, "S1", datetime(2024, 1, 10, 9), "Completed ",
     [_finding("Litter", "rodents seen"), _finding("litter", "more rodents")]),
    (3, "S1", datetime(2024, 1, 10, 15), "completed", [_finding("litter", "a rodent")]),
    (4, "S2", datetime(2024, 1, 5, 8), "completed", [_finding("LITTER ", "RODENT burrow")]),
    (5, "S3", datetime(2024, 1, 20, 8), "completed", [_finding("litter", "cans")]),
    (6, "S3", datetime(2024, 1, 21, 8), "pending", [_finding("litter", "rodent")]),
    (7, "X9", datetime(2024, 1, 9, 8), "completed", [_finding("litter", "rodent")]),
    (8, "S3", datetime(2024, 1, 22, 8), "completed", [_finding("litter", "rodent nest")]),
    (9, "S1", datetime(2023, 12, 20, 8), "completed", [_finding("litter", "rodent")]),
    (10, "S2", datetime(2024, 1, 23, 23), "completed", [_finding("litter", "rodent")]),
    (11, "S1", datetime(2024, 1, 12, 8), "completed", []),
    (12, "S1", datetime(2024, 1, 13, 8), "completed", [_finding(None, "rodent")]),
    (13, None, datetime(2024, 1, 13, 8), "completed", [_finding("litter", "rodent")]),
]
ORDERS = [("W1", "pest", "Rats in playground", None), ("w2", "PEST ", "rodent bait", None),
          ("W3", "pest", "painting", None), ("W4", "Pest", "rat traps", None)]
OBJECTS = [("W1", "S1", 3), ("W1", "P1", 2), ("W1", "S2", 4), ("W2 ", "S2  ", 1),
           ("W3", "S3", 1), ("W4", "S1", 2), ("W4", "S3", 2)]
BOOKINGS = [
    (1, "W1", datetime(2024, 1, 3, 10), 10), (2, "W1", datetime(2024, 1, 15, 7), 10),
    (3, "W1", datetime(2024, 1, 12, 7), 20), (4, "w2", datetime(2024, 1, 4, 7), 10),
    (5, "w2", datetime(2024, 2, 10, 7), 10), (6, "W2", datetime(2024, 1, 6, 7), 10),
    (7, "W3", datetime(2024, 1, 21, 7), 10), (8, "W4", datetime(2023, 12, 1, 7), 10),
    (9, "W4", datetime(2024, 1, 11, 7), 10),
]


def _frames(spark, sites, inspections, orders, objects, bookings):
    bookings = [(c, ev, when, Decimal("2.00"), act) for c, ev, when, act in bookings]
    return (spark.createDataFrame(sites, SCHEMAS["sites"]),
            spark.createDataFrame(inspections, SCHEMAS["inspections"]),
            spark.createDataFrame(orders, SCHEMAS["work_orders"]),
            spark.createDataFrame(bookings, SCHEMAS["booked_hours"]),
            spark.createDataFrame(objects, SCHEMAS["order_objects"]))


def _key(code):
    return code.rstrip(" ").lower()


def _brute_force(sites, inspections, orders, objects, bookings):
    site_ids = {s[0] for s in sites}
    rodent_orders = [o[0] for o in orders if o[1].rstrip(" ").lower() == "pest"
                     and RODENT_DESC.search(o[2].lower())]
    on_sites = [(_key(ev), site, level) for ev, obj, level in objects
                for site in site_ids if obj.rstrip(" ") == site.rstrip(" ")]
    credited = {}
    for code in rodent_orders:
        mine = [(site, level) for ev, site, level in on_sites if ev == _key(code)]
        if mine:
            low = min(level for _, level in mine)
            credited[code] = {site for site, level in mine if level == low}
    bait = {}
    for _, ev, when, act in bookings:
        if act == 10 and when >= datetime(S.year, S.month, S.day) and ev in credited:
            for site in credited[ev]:
                bait.setdefault(site, set()).add(when.date())
    out = []
    for iid, site, when, status, findings in inspections:
        rodents = sum(1 for f in findings if f[0] is not None
                      and f[0].rstrip(" ").lower() == "litter" and "rodent" in f[1].lower())
        if (status.rstrip(" ").lower() != "completed" or not S <= when.date() <= E
                or site not in site_ids or rodents == 0):
            continue
        later = [d for d in bait.get(site, ()) if d >= when.date()]
        first = min(later) if later else None
        out.append((iid, site, when.date(), rodents, first,
                    (first - when.date()).days if first else None))
    return sorted(out)


def _run(spark, *tables):
    got = pest.rodent_inspection_response(*_frames(spark, *tables), S, E)
    assert got.columns == ["inspection_id", "omppropid", "inspection_day", "nrodents",
                           "first_baiting_day", "days_to_baiting"]
    return sorted(tuple(r) for r in got.collect())


def test_fixed_cases(spark):
    got = _run(spark, SITES, INSPECTIONS, ORDERS, OBJECTS, BOOKINGS)
    assert got == _brute_force(SITES, INSPECTIONS, ORDERS, OBJECTS, BOOKINGS)
    assert got == [
        (1, "S1", date(2024, 1, 3), 1, date(2024, 1, 3), 0),
        (2, "S1", date(2024, 1, 10), 2, date(2024, 1, 11), 1),
        (3, "S1", date(2024, 1, 10), 1, date(2024, 1, 11), 1),
        (4, "S2", date(2024, 1, 5), 1, date(2024, 2, 10), 36),
        (8, "S3", date(2024, 1, 22), 1, None, None),
        (10, "S2", date(2024, 1, 23), 1, date(2024, 2, 10), 18),
    ]


def test_random_cases_match_brute_force(spark):
    rng = random.Random(7)
    sites = SITES
    inspections, bookings = [], []
    for i in range(200):
        day = S + timedelta(days=rng.randint(-5, 28))
        findings = [_finding(rng.choice(["litter", "Litter ", "graffiti"]),
                             rng.choice(["rodent", "none", "RODENTS"]))
                    for _ in range(rng.randint(0, 3))]
        inspections.append((i, rng.choice(["S1", "S2", "S3", "X9"]),
                            datetime(day.year, day.month, day.day, rng.randint(0, 23)),
                            rng.choice(["completed", "Completed", "open"]), findings))
    for i in range(150):
        day = S + timedelta(days=rng.randint(-10, 20))
        bookings.append((i, rng.choice(["W1", "w2", "W3", "W4"]),
                         datetime(day.year, day.month, day.day, rng.randint(0, 23)),
                         rng.choice([10, 10, 10, 20])))
    got = _run(spark, sites, inspections, ORDERS, OBJECTS, bookings)
    expected = _brute_force(sites, inspections, ORDERS, OBJECTS, bookings)
    assert got == expected
    assert any(r[4] is not None for r in expected) and any(r[4] is None for r in expected)
