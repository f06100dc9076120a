"""Tables that are updated step by step. All small rows are made up for the test."""

import os
import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldops.functions.dates import midnight
from fieldops.plans import activity_state, day_table, pest
from fieldops.plans.curation import latest_per_task
from fieldops.sources.tables import Tables

from conftest_shared import d, sf_dir, table, ts

ARRIVAL = {"daily_tasks": "entered_at", "inspections": "inspection_date", "audits": "audit_date"}


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_last_activity_equals_all_history_after_every_step(spark, tmp_path, scale):
    source, name = Tables(spark, sf_dir(scale)), uuid.uuid4().hex
    arrived = Tables(spark, str(tmp_path))
    for since, until in [(date(2000, 1, 1), date(2023, 3, 1)), (date(2023, 3, 1), date(2024, 5, 1)), (date(2024, 5, 1), date(2100, 1, 1))]:
        for t, column in ARRIVAL.items():
            part = source.read(t).filter((F.col(column) >= midnight(since)) & (F.col(column) < midnight(until)))
            part.write.mode("append").parquet(arrived.path(t))
        expected = pest.site_last_activity(source.sites, *(spark.read.parquet(arrived.path(t)) for t in ARRIVAL))
        for _ in range(2):
            state = activity_state.update_last_activity(spark, str(tmp_path), name)
            assert rows(activity_state.last_activity_of_sites(source.sites, state)) == rows(expected)


def test_old_files_are_not_read_again(spark, tmp_path):
    tables, name = Tables(spark, str(tmp_path)), uuid.uuid4().hex
    for t in ARRIVAL:
        table(spark, t, []).write.parquet(tables.path(t))
    work = lambda day: table(spark, "daily_tasks", [{"task_id": 1, "gisobjid": 7, "activity": "work", "date_worked": day}])
    work(d("02-01")).write.mode("append").parquet(tables.path("daily_tasks"))
    last = lambda: [r.last_day for r in activity_state.update_last_activity(spark, str(tmp_path), name).filter("id = '7'").collect()]
    assert last() == [d("02-01")]
    work(d("03-01")).write.mode("append").parquet(tables.path("daily_tasks"))
    long_ago = datetime(2020, 1, 1).timestamp()
    for file in os.listdir(tables.path("daily_tasks")):
        os.utime(os.path.join(tables.path("daily_tasks"), file), (long_ago, long_ago))
    assert last() == [d("02-01")]


def entry(task, day, entered, hours=1):
    return {"task_id": task, "date_worked": day, "entered_at": entered, "nhours": Decimal(hours)}


def test_a_merge_writes_only_the_days_it_changes(spark):
    name = uuid.uuid4().hex
    batch = lambda *entries: table(spark, "daily_tasks", list(entries))
    seen = lambda df: sorted((r.task_id, r.date_worked, int(r.nhours)) for r in df.collect())
    assert seen(day_table.read_day_table(spark, name)) == []
    first = batch(entry(1, d("01-01"), ts("01-02")), entry(2, d("01-02"), ts("01-02")), entry(3, d("01-03"), ts("01-04")),
                  entry(3, d("01-03"), ts("01-04")), entry(4, d("01-04"), ts("01-09"), 4))
    assert len(seen(day_table.merge_by_day(spark, name, first))) == 4
    before = day_table._manifest(spark, name)
    late = batch(entry(2, d("01-03"), ts("01-08"), 2), entry(4, d("01-04"), ts("01-05"), 9), entry(5, d("01-05"), ts("01-08")))
    expected = [(1, d("01-01"), 1), (2, d("01-03"), 2), (3, d("01-03"), 1), (4, d("01-04"), 4), (5, d("01-05"), 1)]
    for _ in range(2):
        assert seen(day_table.merge_by_day(spark, name, late)) == expected == seen(day_table.read_day_table(spark, name))
    after = day_table._manifest(spark, name)
    assert after["2024-01-01"] == before["2024-01-01"] and "2024-01-02" not in after
    assert all(after[day] != before[day] for day in ("2024-01-03", "2024-01-04"))
    assert seen(day_table.merge_by_day(spark, name, batch())) == expected


def test_a_merge_that_stops_before_its_manifest_changes_nothing(spark, monkeypatch):
    name = uuid.uuid4().hex
    day_table.merge_by_day(spark, name, table(spark, "daily_tasks", [entry(1, d("01-01"), ts("01-02"))]))
    write = day_table.write_table

    def failing(df, path, partition_by=None):
        if "manifest" in path:
            raise OSError("made up: the storage is away")
        write(df, path, partition_by)

    monkeypatch.setattr(day_table, "write_table", failing)
    with pytest.raises(OSError):
        day_table.merge_by_day(spark, name, table(spark, "daily_tasks", [entry(1, d("01-01"), ts("01-03"), 5)]))
    assert [int(r.nhours) for r in day_table.read_day_table(spark, name).collect()] == [1]


def test_batches_give_the_latest_entry_of_every_task(spark):
    tasks = Tables(spark, sf_dir("odd")).daily_tasks.filter(F.col("date_worked") > date(2024, 5, 20))
    name = uuid.uuid4().hex
    cut = midnight(date(2024, 7, 1))
    day_table.merge_by_day(spark, name, tasks.filter(F.col("entered_at") < cut))
    merged = day_table.merge_by_day(spark, name, tasks.filter(F.col("entered_at") >= cut))
    assert rows(merged) == rows(latest_per_task(tasks))
