"""Reading sources with their declared schemas."""

import os
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldops import jobs
from fieldops.sources import SCHEMAS, SchemaMismatch, Tables, read_table, shared_dir
from fieldops.sources.storage import latest_run, new_run, run_output_path, write_table
from fieldops.sources.tables import check_every_file

from conftest_shared import sf_dir


def test_every_table_reads_with_its_declared_schema(spark):
    t = Tables(spark, sf_dir("sf0.001"))
    for name, schema in SCHEMAS.items():
        assert t.read(name).schema.fieldNames() == schema.fieldNames()


def test_conform_sources_counts_every_row(spark):
    counts = {r.table_name: r.nrows for r in jobs.conform_sources(spark, sf_dir("sf0.001")).collect()}
    for name in SCHEMAS:
        path = os.path.join(sf_dir("sf0.001"), f"{name}.parquet")
        assert counts[name] == pq.ParquetFile(path).metadata.num_rows


def test_drifted_table_is_refused(spark, tmp_path):
    good = Tables(spark, sf_dir("sf0.001")).booked_hours
    wrong_type = str(tmp_path / "wrong_type")
    good.withColumn("boo_hours", F.col("boo_hours").cast("double")).write.parquet(wrong_type)
    with pytest.raises(SchemaMismatch, match="boo_hours"):
        read_table(spark, wrong_type, "booked_hours")
    missing = str(tmp_path / "missing")
    good.drop("boo_act").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="missing column boo_act"):
        read_table(spark, missing, "booked_hours")


def test_extra_stored_columns_are_pruned(spark, tmp_path):
    path = str(tmp_path / "extra")
    Tables(spark, sf_dir("sf0.001")).sites.withColumn("note", F.lit("x")).write.parquet(path)
    assert read_table(spark, path, "sites").columns == SCHEMAS["sites"].fieldNames()


def test_jobs_refuse_a_session_without_a_shared_folder():
    # A stand-in session object that names no checkpoint folder anywhere.
    bare = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: default),
                           sparkContext=SimpleNamespace(getCheckpointDir=lambda: None))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(bare)


@pytest.mark.parametrize("good_first", [True, False])
@pytest.mark.parametrize("drift", ["sla_missing", "gisobjid_as_text"])
def test_a_single_drifted_file_is_refused(spark, tmp_path, drift, good_first):
    sites = Tables(spark, sf_dir("sf0.001")).sites
    bad = sites.drop("sla") if drift == "sla_missing" else sites.withColumn("gisobjid", sites.gisobjid.cast("string"))
    folder = tmp_path / "sites.parquet"
    folder.mkdir()
    for i, df in enumerate([sites, bad] if good_first else [bad, sites]):
        df.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        next((tmp_path / f"part{i}").glob("*.parquet")).rename(folder / f"part-{i}.parquet")
    with pytest.raises(SchemaMismatch):
        check_every_file(spark, str(folder), "sites")


def test_latest_run_passes_over_unfinished_ones(spark):
    folder = f"test-{new_run()}"
    tables = [(folder, "curated"), (folder, "quarantine")]
    assert latest_run(spark, *tables) is None
    runs = [f"run-{i}" for i in range(3)]
    for run in runs[:2]:
        for table in tables:
            write_table(spark.range(3), run_output_path(spark, *table, run=run))
    write_table(spark.range(3), run_output_path(spark, *tables[0], run=runs[2]))    # stopped before its quarantine
    assert latest_run(spark, *tables) == "run-1"
    assert latest_run(spark, tables[0]) == "run-2"
