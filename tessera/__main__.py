"""Run one job from the command line.

    python -m tessera list
    python -m tessera <job> <source_dir> [--master local[8]] [--show 20]
        [--conf key=value ...] [--input-gb N --cores N]

Jobs that publish tables write them under the session's warehouse
(``spark.sql.warehouse.dir``); the job's result is shown, or counted with
``--count``.  A test run whose error-severity tests fail exits with 1.
"""

from __future__ import annotations

import argparse
import sys

from tessera.plans import customers, interest, order_quality, orders, pii, profiles, sales, staging, warehouse
from tessera.streaming import upserted


def _jobs() -> dict:
    """Every ``<name>_job(spark, source_dir)`` of the plan and stream modules,
    by name, plus the order-mart test run and the whole build."""
    found = {}
    for module in (orders, order_quality, sales, interest, customers, profiles, pii, staging, upserted):
        for attr, fn in vars(module).items():
            if attr.endswith("_job") and callable(fn):
                found[attr[:-len("_job")]] = fn
    found["order_mart_test_run"] = order_quality.order_mart_test_run
    found["warehouse_build"] = warehouse.build_warehouse
    return found


JOBS = _jobs()


def main(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--count", action="store_true")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="a Spark setting; may be repeated")
    parser.add_argument("--input-gb", type=float, default=None,
                        help="input size, to size shuffles and scans (with --cores)")
    parser.add_argument("--cores", type=int, default=None, help="total executor cores")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.source_dir:
        parser.error("give a job from 'list' and a source folder")
    from tessera.operators.quality import ChecksFailed
    from tessera.session import build_session, scale_conf
    conf = {}
    if args.input_gb is not None and args.cores:
        conf.update(scale_conf(int(args.input_gb * 1024 ** 3), args.cores))
    for item in args.conf:
        key, _, value = item.partition("=")
        conf[key] = value
    spark = build_session(master=args.master, conf=conf)
    try:
        result = JOBS[args.job](spark, args.source_dir)
    except ChecksFailed as failed:
        print(failed, file=sys.stderr)
        return 1
    if args.count:
        print(result.count())
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
