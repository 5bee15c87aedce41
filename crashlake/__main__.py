"""Run one job from the command line (``python -m crashlake`` or ``spark-submit``).

    python -m crashlake report_by_hour /data/crash_tables --show 25
    spark-submit crashlake/__main__.py crash_etl_full_run /data/crash_tables \
        --checkpoint-dir hdfs:///shared/crashlake --output hdfs:///shared/out/fact --cluster
"""

from __future__ import annotations

import argparse
import sys

from crashlake.plans import deliveries, etl, jobs, safety

# Jobs that take (spark, data_dir) and return a DataFrame, by name.
JOBS = {
    name: getattr(module, name)
    for module, names in (
        (jobs, [n for n in dir(jobs) if not n.startswith("_")]),
        (etl, ["crash_etl_full_run", "refresh_fact_table_incremental"]),
        (deliveries, ["replay_export_deliveries"]),
        (safety, [n for n in dir(safety) if not n.startswith("_")]),
    )
    for name in names
    if callable(getattr(module, name)) and getattr(getattr(module, name), "__module__", "") == module.__name__
    and getattr(module, name).__code__.co_varnames[:2] == ("spark", "data_dir")
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlake", description="Run one crash ETL or report job.")
    parser.add_argument("job", choices=sorted(JOBS), help="job to run")
    parser.add_argument("data_dir", help="folder holding the crash_export, crash_staging, person_export tables")
    parser.add_argument("--checkpoint-dir", help="shared folder for job outputs (spark.checkpoint.dir)")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--cluster", action="store_true", help="apply the cluster sizing profile")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)

    from crashlake.session import build_session

    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, app_name=f"crashlake-{args.job}", extra_conf=extra, cluster=args.cluster)
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
