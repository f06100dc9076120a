"""Curation jobs: quarantine, deduplication, idempotent reruns and merges.

The task rows are made up for the tests, some deliberately malformed.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldops.plans import curation
from fieldops.sources.tables import Tables

from conftest_shared import d, sf_dir, table, ts


def _tasks(spark):
    def row(task_id, entered, **kw):
        base = dict(task_id=task_id, omppropid="Q001", gisobjid=7, date_worked=date(2024, 1, 4),
                    activity=" Work\t", nhours=Decimal("2.00"), ncrew=1, entered_at=entered)
        base.update(kw)
        return base
    early, late = datetime(2024, 1, 4, 9), datetime(2024, 1, 20, 9)
    return table(spark, "daily_tasks", [
        row(1, early), row(1, early),                       # a re-sent copy
        row(2, early, nhours=Decimal("1.00")), row(2, late, nhours=Decimal("3.00")),
        row(3, early, date_worked=None),                    # no day
        row(4, early, nhours=Decimal("25.00")),             # more than a day of hours
        row(5, early, ncrew=-1),                            # negative crew
        row(6, early, nhours=None, ncrew=None, activity=None),
    ])


def test_curate_tasks_quarantines_and_dedupes(spark):
    curated, quarantine = curation.curate_tasks(_tasks(spark))
    got = {r.task_id: r for r in curated.collect()}
    assert sorted(got) == [1, 2, 6]
    assert got[2].nhours == Decimal("3.00")
    assert got[1].activity_norm == "work" and got[1].activity == " Work\t"
    assert got[6].activity_norm is None
    assert sorted(r.task_id for r in quarantine.collect()) == [3, 4, 5]


def test_ingest_twice_gives_the_same_table(spark, tmp_path):
    tasks = _tasks(spark)
    runs = []
    for run in ("first", "second"):
        paths = str(tmp_path / run / "tasks"), str(tmp_path / run / "quarantine")
        runs.append(sorted(tuple(r) for r in curation.ingest_daily_tasks(spark, tasks, *paths).collect()))
    assert runs[0] == runs[1] and len(runs[0]) == 3
    assert (tmp_path / "first" / "tasks" / "date_worked=2024-01-04").is_dir()


def test_writes_never_replace_an_existing_table(spark, tmp_path):
    tasks = _tasks(spark)
    paths = str(tmp_path / "tasks"), str(tmp_path / "quarantine")
    curation.ingest_daily_tasks(spark, tasks, *paths)
    with pytest.raises(Exception):
        curation.ingest_daily_tasks(spark, tasks, *paths)
    assert spark.read.parquet(paths[0]).count() == 3


def test_merging_a_batch_twice_changes_nothing(spark):
    tasks = Tables(spark, sf_dir("sf0.001")).daily_tasks
    cut = datetime(2024, 7, 1)
    curated = tasks.filter(tasks.entered_at < cut)
    batch = tasks.filter(tasks.entered_at >= cut)
    once = curation.merge_task_batch(curated, batch)
    twice = curation.merge_task_batch(once, batch)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == tasks.select("task_id").distinct().count()


def test_merge_into_a_unique_table_regroups_only_the_batch_ids(spark):
    tasks = Tables(spark, sf_dir("sf0.001")).daily_tasks
    cut = datetime(2024, 7, 1)
    curated, _ = curation.curate_tasks(tasks.filter(tasks.entered_at < cut))
    curated = curated.select(*tasks.columns)
    # A re-sent entry: an existing task entered again later with other hours.
    resent = (curated.orderBy("task_id").limit(3)
              .withColumn("entered_at", F.col("entered_at") + F.expr("INTERVAL 400 DAYS"))
              .withColumn("nhours", F.lit(2.25).cast("decimal(10,2)")))
    batch = tasks.filter(tasks.entered_at >= cut).unionByName(resent)
    full = curation.merge_task_batch(curated, batch)
    narrow = curation.merge_task_batch(curated, batch, curated_is_unique=True)
    rows = sorted(map(tuple, narrow.collect()))
    assert rows == sorted(map(tuple, full.collect()))
    assert len(rows) == len({r[0] for r in rows})
    assert narrow.join(resent, ["task_id", "entered_at", "nhours"], "left_semi").count() == 3
    again = curation.merge_task_batch(narrow, batch, curated_is_unique=True)
    assert sorted(map(tuple, again.collect())) == rows
    plan = narrow._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan


def test_flatten_findings_positions(spark):
    def f(feature):
        return {"feature": feature, "findings": None, "comments": None}
    insp = table(spark, "inspections", [
        dict(inspection_id=1, omppropid="A", inspection_date=datetime(2024, 1, 1),
             inspection_status="Completed", findings=[f("Litter"), f("Lawn"), f("Litter")]),
        dict(inspection_id=2, omppropid="B", inspection_date=datetime(2024, 1, 1),
             inspection_status="Open", findings=[])])
    got = [(r.inspection_id, r.finding_no, r.feature)
           for r in curation.flatten_findings(insp).orderBy("finding_no").collect()]
    assert got == [(1, 1, "Litter"), (1, 2, "Lawn"), (1, 3, "Litter")]


@pytest.mark.parametrize("ids_at_once", [curation.BROADCAST_IDS, 0])
def test_a_merge_regroups_only_tasks_that_repeat(spark, tmp_path, monkeypatch, ids_at_once):
    """Made-up entries: task 1 corrected later, task 2 sent twice, two without an id."""
    monkeypatch.setattr(curation, "BROADCAST_IDS", ids_at_once)
    entry = lambda task, hour, notes: {"task_id": task, "date_worked": d("01-05"), "entered_at": ts("01-05", hour), "notes": notes}
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    table(spark, "daily_tasks", [entry(1, 8, "first"), entry(2, 8, "same"), entry(3, 8, "old"), entry(None, 8, "a")]).write.parquet(old)
    batch = table(spark, "daily_tasks", [entry(1, 9, "later"), entry(2, 8, "same"), entry(4, 9, "new"), entry(None, 9, "b")])
    merged = curation.merge_into_table(spark, old, batch, new, curated_is_unique=True)
    assert {(r.task_id, r.notes) for r in merged.collect()} == {(1, "later"), (2, "same"), (3, "old"), (4, "new"), (None, "b")}
    assert merged.count() == 5
    assert sorted(r.task_id for r in spark.read.parquet(f"{new}-repeated-ids").collect()) == [1, 2]


def test_a_merge_computes_its_batch_once(spark, tmp_path):
    """Made-up entries, counted as the batch is computed."""
    computed = spark.sparkContext.accumulator(0)

    def counted(row):
        computed.add(1)
        return row

    entries = [{"task_id": task, "date_worked": d("01-05"), "entered_at": ts("01-05", 8)} for task in (1, 2, 2, None)]
    rows = table(spark, "daily_tasks", entries)
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    rows.filter("task_id = 1").write.parquet(old)
    batch = spark.createDataFrame(rows.rdd.map(counted), rows.schema)
    merged = curation.merge_into_table(spark, old, batch, new, curated_is_unique=True)
    assert sorted((r.task_id for r in merged.collect()), key=str) == [1, 2, None]
    assert computed.value == len(entries)
