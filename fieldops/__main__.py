"""Run one job and write its result.

    python -m fieldops pest_control_report /data/parks /reports/pest --start 2024-01-07 --end 2024-01-13
    spark-submit --py-files fieldops.zip fieldops/__main__.py weekly_sla_report /data/parks /reports/sla --borough M

The job reads the source tables from the folder given second and writes its
result to the folder given third, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import date

from fieldops import jobs
from fieldops.config import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    table = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m fieldops", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet for every source")
    parser.add_argument("output", help="new folder the result is written to")
    parser.add_argument("--start", type=date.fromisoformat, help="first day of the period")
    parser.add_argument("--end", type=date.fromisoformat, help="last day of the period")
    parser.add_argument("--borough", help="one-letter borough for the weekly SLA jobs")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    job = table[args.job]
    accepted = inspect.signature(job).parameters
    options = {k: v for k, v in (("start", args.start), ("end", args.end),
                                 ("borough", args.borough)) if v is not None}
    unknown = sorted(set(options) - set(accepted))
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(unknown)}")

    spark = build_session(app_name=f"fieldops-{args.job}")
    writer = job(spark, args.tables_dir, **options).write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)


if __name__ == "__main__":
    main()
