"""Field-operations analytics on Spark.

Reports and reusable DataFrame operators for a parks department's crew task
logs, supervisor inspections, audits, work orders and effective-dated
service-level agreements (SLAs):

* ``plans.service``  -- weekly SLA progress and the quarterly site review.
* ``plans.pest``     -- the rodent-programme scorecard with parent subtotals.
* ``plans.quality``  -- duplicate entries, SLA conflicts, late restatements.
* ``plans.curation`` -- ingest, merge and flatten jobs that write tables.
* ``streaming``      -- the same service totals kept current from a stream.

Every function takes and returns ``DataFrame`` objects and never collects
rows; ``jobs`` wires them to Parquet tables in a folder.
"""

import sys

from pyspark import cloudpickle

from fieldops.config import DEFAULT_BOROUGH, DEFAULT_END, DEFAULT_START

__all__ = ["DEFAULT_BOROUGH", "DEFAULT_END", "DEFAULT_START"]

# Tasks carry the functions of this package with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
