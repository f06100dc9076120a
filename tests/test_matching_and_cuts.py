"""Pairs of inspections and audits, and changes of visit rates, against trying everything. All rows are made up."""

import itertools
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from fieldops import jobs
from fieldops.plans import pairing, visit_rates

from conftest_shared import d, sf_dir, table, ts


def every_pairing(inspected, audited, gap):
    """All ways to pair some of the days, crossing ones included."""
    if not inspected:
        yield []
        return
    first, rest = inspected[0], inspected[1:]
    yield from every_pairing(rest, audited, gap)
    for b in audited:
        if abs(first - b) <= gap:
            for more in every_pairing(rest, [x for x in audited if x != b], gap):
                yield [(first, b), *more]


@pytest.mark.parametrize("seed", range(60))
def test_the_best_of_all_pairings(seed):
    rng = random.Random(seed)
    a, b = (sorted(rng.sample(range(25), rng.randint(0, 5))) for _ in "ab")
    best = min(every_pairing(a, b, 4), key=lambda p: (-len(p), sum(abs(x - y) for x, y in p), sorted(p)))
    assert pairing.best_pairs(a, b, 4) == best


def test_pairs_carry_burrows_and_holes(spark):
    sites = table(spark, "sites", [{"omppropid": s, "gispropnum": "P"} for s in ("S1", "S2")])
    seen = lambda i, at, n, site="S1", status="Completed": {
        "inspection_id": i, "omppropid": site, "inspection_date": at, "inspection_status": status,
        "findings": [("Litter", "", f"[{n}]")]}
    inspections = table(spark, "inspections", [
        seen(1, ts("01-10", 9), 3), seen(2, ts("01-10", 15), 1), seen(3, ts("01-20"), 5), seen(4, ts("06-01"), 2),
        seen(5, ts("01-12"), 7, status="Open"), seen(6, ts("01-10"), 7, site="X")])
    audit = lambda i, at, site="S1", kind="pip ": {"audit_id": i, "prop_id": site, "audit_date": at, "inspectiontype": kind}
    audits = table(spark, "audits", [audit(1, ts("01-12", 8)), audit(2, ts("01-12", 10)), audit(3, ts("06-15", 1)),
                                     audit(4, ts("01-21"), kind="Other"), audit(5, ts("01-10"), "s1"), audit(6, ts("03-01"))])
    hazards = table(spark, "audit_hazards", [
        {"audit_id": i, "prop_id": "other", "audit_date": ts("01-01"), "probhaz": "Rodent Holes", "number": n}
        for i, n in ((1, "2"), (1, "2"), (2, "10+"), (2, "n/a"))])
    found = pairing.inspection_audit_pairs(sites, inspections, audits, hazards)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("S1", d("01-10"), d("01-12"), 4, 14), ("S1", d("06-01"), d("06-15"), 2, 0)]


def cut_cost(values, starts, penalty):
    parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
    return sum(((p - p.mean()) ** 2).sum() + penalty for p in parts)


@pytest.mark.parametrize("penalty", [0.5, 2.0, 5.0])
def test_the_best_of_all_cuts(penalty):
    rng = np.random.default_rng(int(penalty * 10))
    series = rng.integers(0, 4, size=(40, 8)).astype(float)
    series[:5] = [[0] * 8, [1] * 8, [0, 0, 0, 0, 4, 4, 4, 4], [1, 0, 1, 0, 1, 0, 1, 0], [0, 2, 0, 2, 2, 2, 0, 0]]
    for values, ends in zip(series, visit_rates.best_cuts(series, penalty)):
        cuts = [(0, *more) for n in range(8) for more in itertools.combinations(range(1, 8), n)]
        least = min(cut_cost(values, cut, penalty) for cut in cuts)
        best = min((c for c in cuts if cut_cost(values, c, penalty) < least + 1e-9), key=lambda c: (len(c), c))
        starts = [0]
        while ends[starts[-1]] < 8:
            starts.append(int(ends[starts[-1]]))
        assert tuple(starts) == best


def test_whole_weeks_run_from_sunday_to_saturday():
    assert visit_rates.whole_weeks(date(2024, 1, 7), date(2024, 1, 20)) == (date(2024, 1, 7), 2)
    assert visit_rates.whole_weeks(date(2024, 1, 8), date(2024, 1, 26)) == (date(2024, 1, 14), 1)
    assert visit_rates.whole_weeks(date(2024, 1, 8), date(2024, 1, 12))[1] == 0


def test_a_lasting_change_is_reported_once(spark):
    sunday = date(2024, 1, 7)
    visits = [(week, day) for week in range(20) for day in range(5 if week < 10 else 1)]
    work = lambda i, unit, day, activity="Work": {"task_id": i, "omppropid": unit, "date_worked": day, "activity": activity}
    rows = [work(i, "U", sunday + timedelta(days=7 * w + k)) for i, (w, k) in enumerate(visits)]
    rows += [rows[0], work(900, None, sunday), work(901, "V", sunday, "Lunch"), work(902, "W", sunday - timedelta(days=1)),
             work(903, "U", sunday + timedelta(days=139), "lunch")]
    found = visit_rates.visit_rate_changes(table(spark, "daily_tasks", rows)).collect()
    assert [tuple(r) for r in sorted(found)] == [
        ("U", sunday, date(2024, 3, 16), 10, 5.0), ("U", date(2024, 3, 17), date(2024, 5, 25), 10, 1.0)]
    assert visit_rates.visit_rate_changes(table(spark, "daily_tasks", [])).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_segments_cover_every_week_once(spark, scale):
    spans = defaultdict(list)
    for r in jobs.visit_rate_changes(spark, sf_dir(scale)).collect():
        assert (r.last_day - r.first_day).days + 1 == 7 * r.nweeks
        spans[r.omppropid].append((r.first_day, r.last_day))
    assert spans
    for own in spans.values():
        own.sort()
        assert all(b[0] - a[1] == timedelta(days=1) for a, b in zip(own, own[1:]))
    assert len({(own[0][0], own[-1][1]) for own in spans.values()}) == 1
