"""Every job with an expected-result SQL statement agrees with it on the sf0.01 tables
and on the small tables full of NULLs, repeated rows and repeated keys."""

import pytest

from fieldops import jobs
from fieldops.plans import expected_sql, expected_sql_names

from compare import assert_same_rows, sort_key
from conftest_shared import sf_dir

ORDERED = {
    "weekly_sla_report": ["district", "sla", "week_start", "property_number"],
    "site_review_report": ["omppropid"],
    "site_review_report_incl_withdrawn_later": ["omppropid"],
    "pest_control_report": ["gispropnum", "omppropid"],
    "pest_control_report_corrected": ["gispropnum", "omppropid"],
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", expected_sql_names())
def test_job_matches_expected_sql(spark, name, scale):
    tables = sf_dir(scale)
    df = getattr(jobs, name)(spark, tables)
    n = assert_same_rows(df, tables, expected_sql(name))
    if scale == "sf0.01":
        assert n > 0, f"{name} returned no rows"
    if name in ORDERED:
        keys = [tuple(r) for r in df.select(*ORDERED[name]).collect()]
        assert keys == sorted(keys, key=sort_key)
