"""Command line: run one job on a landed folder and write its result as Parquet.

    python -m rankfolio reports.trend_band_sweep /data/landed /data/out/sweep
    python -m rankfolio adjusted.period_returns /data/landed /data/out/q --param frequency=quarterly

The job is ``<module>.<function>`` under ``rankfolio.plans``; ``--param``
passes keyword arguments as text.
"""

from __future__ import annotations

import argparse
import importlib

from rankfolio.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="rankfolio", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> under rankfolio.plans, e.g. reports.trend_band_sweep")
    parser.add_argument("landed_dir", help="folder holding the landed <table>.parquet files")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument("--param", action="append", default=[], help="keyword argument as name=value")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for intermediate tables, unless spark.checkpoint.dir is already set")
    args = parser.parse_args(argv)

    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"rankfolio.plans.{module_name}"), func_name)
    params = dict(p.split("=", 1) for p in args.param)
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(args.master, extra=extra)
    job(spark, args.landed_dir, **params).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
