import os
from datetime import date, datetime

import pytest

from fieldops.config import build_session
from fieldops.sources.schemas import SCHEMAS

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", app_name="fieldops-tests", shuffle_partitions=4,
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.sql.autoBroadcastJoinThreshold": "10485760",
                                   "spark.sql.maxMetadataStringLength": "10000"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def table(spark, name, rows):
    """DataFrame of source table ``name`` from dicts; missing columns are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def d(month_day: str, year: int = 2024) -> date:
    m, dd = month_day.split("-")
    return date(year, int(m), int(dd))


def ts(month_day: str, hour: int = 0, year: int = 2024) -> datetime:
    day = d(month_day, year)
    return datetime(day.year, day.month, day.day, hour)
