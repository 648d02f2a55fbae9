"""Run one job over a folder of tables and write its result as Parquet.

    python -m propensity JOB TABLES_DIR OUTPUT_DIR [--store DIR] [--master local[8]]
    python -m propensity --list

Jobs that merge exports into stored tables keep them in the folder given by
``--store``, and continue from there on the next run.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from propensity.plans import evaluation, features, incremental, ingest, quality, scoring, signup, summaries, training, upserts
from propensity.session import build_session
from propensity.streaming import jobs as streaming

MODULES = [evaluation, features, incremental, ingest, quality, scoring, signup, summaries, training, upserts, streaming]
# Every function NAME_job of these modules is the job NAME.
JOBS = {name.removesuffix("_job"): job for module in MODULES for name, job in vars(module).items()
        if name.endswith("_job") and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="propensity", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job", nargs="?")
    p.add_argument("tables", nargs="?")
    p.add_argument("output", nargs="?")
    p.add_argument("--store", default=None)
    p.add_argument("--master", default=None)
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    if a.list or not a.job:
        for name, fn in sorted(JOBS.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if a.job not in JOBS or not a.tables or not a.output:
        p.error("need a known JOB, TABLES_DIR and OUTPUT_DIR (see --list)")
    job, options = JOBS[a.job], {}
    if a.store:
        if "store_dir" not in inspect.signature(job).parameters:
            p.error(f"{a.job} keeps no store")
        options["store_dir"] = a.store
    spark = build_session(master=a.master)
    job(spark, a.tables, **options).write.mode("errorifexists").parquet(a.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
