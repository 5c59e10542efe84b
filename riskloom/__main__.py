"""Run one job over a folder of tables from the command line.

    python -m riskloom reports.high_risk_profile /data/tables --show 20
    python -m riskloom watchlist.sync_audit /data/tables --out /data/out/audit

The job is ``riskloom.plans.<module>.<name>_job`` (or a streaming module's job
of that name).  With ``--out`` the result is written as Parquet, otherwise the
first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from riskloom.session import build_session


def resolve(name: str):
    module, _, job = name.partition(".")
    if not job:
        raise SystemExit("name the job as <module>.<job>, e.g. reports.high_risk_profile")
    for package in ("riskloom.plans", "riskloom.streaming"):
        try:
            mod = importlib.import_module(f"{package}.{module}")
        except ModuleNotFoundError:
            continue
        fn = getattr(mod, f"{job}_job", None)
        if fn is not None:
            return fn
    raise SystemExit(f"no job {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<job>, e.g. migration.customer_migration_cif")
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(args.master, f"riskloom-{args.job}")
    df = job(spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
